"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "bb": "sch ung ein ich keit ver ü ö ß ge be zu pf tz au ie".split(),
    "cc": "ка но ст ов ра ли по ен ть ва ро ко не при".split(),
}
# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "id key row new group shard fields label host wrapper node first count mask bucket queue turn ahead ids "
    "content metadata score c0 a.b `odd"
).split()


def generate_text(seed, num_words, language="aa"):
    """Generate synthetic sentences in which no sequence of several words occurs twice."""
    rng = random.Random(f"{seed} {language}")
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        words.append(word + ("." if i % 11 == 10 else ""))
    return " ".join(words)


def documents(spark, rows):
    """Create a documents DataFrame from tuples of id, text and, optionally, language and source."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows],
            DOCUMENT_SCHEMA,
        )
    )


def labels(spark, label_column, rows):
    return spark.createDataFrame(list(rows), f"doc_id bigint, {label_column} int")


def make_edge_case_rows(first_id=10_000):
    """Return rows with nulls in every column, empty and blank texts, duplicate rows and ids, extreme ids, and two very long texts."""
    return [
        (first_id, None, None, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c "),
        (first_id + 3, generate_text("twice", 40)),
        (first_id + 3, generate_text("twice", 40)),
        (first_id + 4, generate_text("one id", 30), None, "web"),
        (first_id + 4, generate_text("two texts", 30), "aa", None),
        (None, generate_text("no id", 35)),
        (None, generate_text("no id", 35) + " and more"),
        (None, None, None, None),
        (-(2**63), "Ünïcödé 🙂 日本語のテキスト \x00  no-break thin É"),
        (first_id + 5, generate_text("long", 30_000)),
        (first_id + 6, "x" * 70_000),
    ]


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'kept' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def assert_preserves_columns(input_df, output_df, *added_columns):
    """Assert that `output_df` has the input columns followed by `added_columns`, with the conflicting columns unchanged."""
    assert output_df.columns == [
        *input_df.columns,
        *(name for name in added_columns if name not in input_df.columns),
    ]
    rows = output_df.collect()
    assert len(rows) == input_df.count()
    assert all(row[name] == "kept" for row in rows for name in CONFLICTING_COLUMNS)
    return rows
