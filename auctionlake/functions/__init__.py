"""Column functions for parsing notice fields, plus a few Python helpers that run on executors."""
