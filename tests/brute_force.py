"""Brute-force reference implementations of the file and page rules, one character, page and crawl at a time.

They share no parsing code with the library. Pages are parsed with `html.parser` into a `minidom` tree.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import date
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.dom import minidom

import regex

from auctionlake.feeds import ALBION, BANK_E, FEEDS, UNIFIED_COLUMNS, WEB3, Feed
from auctionlake.functions.text import MISSING_TOKENS
from tests.messy_tables import LABELS
from tests.support import run_with_shared_sql, read_rows, write_tables

FEED_BY_NAME = {feed.name: feed for feed in FEEDS}
OPTIONAL_FIELDS = {
    "asset",
    "event_type",
    "drt_name",
    "submission_start_date",
    "auction_start_date",
} | {f"unnamed_{position}" for position in (0, 10, 11, 12, 14)}


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def grouped(rows, *key: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key)].append(row)
    return list(groups.values())


def null_if_missing(value: str | None) -> str | None:
    return None if value in MISSING_TOKENS else value


def parse_delimited_text(text: str, separator: str) -> tuple[list[list[str]], bool]:
    """Return the complete records of a file and whether it ends inside a quoted field."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    state = "start"
    offset = 0
    while offset < len(text):
        character = text[offset]
        if state == "quoted":
            if text.startswith('""', offset):
                field, offset = field + '"', offset + 1
            elif character == '"':
                state = "plain"
            else:
                field += character
        elif character == '"' and state == "start":
            state = "quoted"
        elif character == separator:
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == "\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif not text.startswith("\r\n", offset):
            field, state = field + character, "plain"
        offset += 1
    if state == "plain" or (fields and state == "start"):
        records.append([*fields, field])
    return records, state == "quoted"


def map_cells_by_header(feed: Feed, header: list[str], cells: list[str]) -> dict:
    record = {}
    for expected_index, field in enumerate(feed.fields):
        indices = [
            index
            for index, name in enumerate(header)
            if name == field.header and (name or index == expected_index)
        ]
        record[field.column] = (
            cells[indices[0]] if indices and indices[0] < len(cells) else None
        )
    return record


def parse_feed_files(data_dir: str) -> list[dict]:
    """Return the feed files in arrival order, each with its `status`, `names`, `lines` and raw `records`."""
    files = []
    for file in sorted(
        read_rows(data_dir, "landed_files"),
        key=lambda file: (file["arrived_at"], file["file_id"]),
    ):
        name_match = regex.fullmatch(
            r"(\w+)_auctions_([0-9]{4})([0-9]{2})([0-9]{2})\.(\w+)", file["file_name"]
        )
        feed = name_match and FEED_BY_NAME.get(name_match[1])
        if not feed or name_match[5] != feed.extension:
            continue
        try:
            snapshot_date = date(*map(int, name_match.group(2, 3, 4)))
        except ValueError:
            continue
        lines, has_unclosed_quote = parse_delimited_text(
            file["file_text"], feed.separator
        )
        header, *body = lines or [[]]
        missing_columns = {
            column
            for column, name in map_cells_by_header(feed, header, header).items()
            if name is None
        }
        status_checks = {
            "no_header": not lines and not has_unclosed_quote,
            "unclosed_quote": has_unclosed_quote,
            "wide_record": any(len(cells) > len(header) for cells in body),
            "missing_header": missing_columns - OPTIONAL_FIELDS,
            "ok": True,
        }
        status = next(
            candidate for candidate, applies in status_checks.items() if applies
        )
        is_valid = status == "ok"
        metadata = {
            **select_fields(file, "file_id", "zone_id"),
            "feed": feed.name,
            "snapshot_date": snapshot_date,
        }
        records = [
            {**metadata, "row_no": n, **map_cells_by_header(feed, header, cells)}
            for n, cells in enumerate(body, 1)
        ]
        files.append(
            {
                **file,
                **metadata,
                "status": status,
                "names": [
                    name or f"Unnamed: {position}"
                    for position, name in enumerate(header)
                ],
                "lines": body,
                "records": records if is_valid else [],
                "record_count": len(body) if is_valid else None,
                "short_count": (
                    sum(len(cells) < len(header) for cells in body)
                    if is_valid
                    else None
                ),
            }
        )
    return files


def unify_records(records: list[dict]) -> list[dict]:
    """Convert raw records from any feed to the unified schema, using its SQL definition."""
    numbered = [{**record, "row_no": index} for index, record in enumerate(records)]
    tables = {
        f"{feed.name}_records": [row for row in numbered if row["feed"] == feed.name]
        for feed in FEEDS
    }
    with tempfile.TemporaryDirectory() as folder:
        unified_rows = run_with_shared_sql(
            write_tables(folder, **tables),
            f"SELECT {', '.join(UNIFIED_COLUMNS)} FROM unified ORDER BY row_no",
        )
    return [
        {
            "file_id": record.get("file_id"),
            **select_fields(record, "zone_id", "snapshot_date", "row_no"),
            **row,
        }
        for record, row in zip(records, unified_rows)
    ]


def with_days_left(rows: list[dict], today: date | None = None) -> list[dict]:
    def days_until_deadline(row: dict) -> int | None:
        return (
            row["deadline"]
            and (row["deadline"].date() - (today or row["snapshot_date"])).days
        )

    return [{**row, "days_until_submission": days_until_deadline(row)} for row in rows]


def outbox(data_dir: str, candidates: list[dict], as_of: date) -> list[dict]:
    """Build the email digests from candidate files and crawls. Ties on snapshot date go to the later candidate."""
    eligible = sorted(
        (c for c in candidates if c["snapshot_date"] <= as_of),
        key=lambda c: c["snapshot_date"],
    )
    latest_snapshots = [
        group[-1]
        for group in grouped(eligible, "zone_id", "feed")
        if group[-1]["status"] == "ok"
    ]
    rows = with_days_left(
        unify_records(
            [record for snapshot in latest_snapshots for record in snapshot["records"]]
        ),
        as_of,
    )
    digests = []
    for subscription in run_with_shared_sql(
        data_dir, "FROM checked_subscriptions WHERE reason IS NULL"
    ):
        zone_id, threshold = subscription["zone_id"], subscription["days_threshold"]
        if zone_id not in {snapshot["zone_id"] for snapshot in latest_snapshots}:
            continue
        days_left = [
            row["days_until_submission"]
            for row in rows
            if row["zone_id"] == zone_id and row["deadline"]
        ]
        count = sum(0 <= days <= threshold for days in days_left)
        criteria = f"auctions with submission deadlines between 0 and {threshold} days."
        match_message = (
            f"Found {count} {criteria}\n\nFull details are attached in the CSV file."
        )
        digests.append(
            {
                **select_fields(subscription, "subscription_id", "zone_id", "sender"),
                "recipients": ",".join(subscription["addresses"]),
                "match_count": count,
                "subject": f"Auction Alerts - Upcoming Deadlines ({as_of})",
                "body": (
                    match_message if count else f"No {criteria} No CSV file attached."
                ),
                "has_attachment": count > 0,
            }
        )
    return digests


class DomBuilder(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.document = minidom.Document()
        self.open = [self.document.createElement("page")]
        self.feed(html or "")
        self.close()
        self.root = self.open[0]

    def handle_starttag(self, tag, attributes):
        element = self.open[-1].appendChild(self.document.createElement(tag))
        for name, value in reversed(attributes):
            element.setAttribute(name, value or "")
        if tag not in ("br", "hr", "img", "meta", "wbr"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tagName == tag for element in self.open):
            while (closed := self.open.pop()).tagName != tag:
                pass
            if tag == "script":
                closed.parentNode.removeChild(closed)

    def handle_data(self, data):
        self.open[-1].appendChild(self.document.createTextNode(data))


def find(root, *tags: str, css: str | None = None) -> list:
    matches = [
        element
        for element in root.getElementsByTagName("*")
        if not tags or element.tagName in tags
    ]
    return [
        element
        for element in matches
        if css is None or css in element.getAttribute("class").split()
    ]


def texts(node) -> list[str]:
    return (
        [node.data]
        if node.nodeName == "#text"
        else [text for child in node.childNodes for text in texts(child)]
    )


def get_direct_text(element) -> str:
    return next(
        (child.data for child in element.childNodes if child.nodeName == "#text"), ""
    )


def cell_text(element) -> str:
    return "".join(
        regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)
        for text in texts(element)
    )


def iter_siblings(node, direction: str):
    while node := getattr(node, direction):
        yield node


def parse_card(card) -> dict:
    def find_after_label(label: str, tag: str) -> list:
        return [
            element
            for element in find(card, tag)
            if any(
                node.nodeName == "p" and label in get_direct_text(node)
                for node in iter_siblings(element, "previousSibling")
            )
        ]

    candidates = [
        find_after_label("Auction ID", "p"),
        find(card, "h2"),
        find(card, css="property-location"),
        find_after_label("Bank Name", "div"),
        find(card, css="reserve_price"),
        find_after_label("Auction Date", "p"),
    ]
    values = [
        (
            " ".join(regex.findall(r"\P{White_Space}+", "".join(texts(c[0]))))
            if c
            else None
        )
        for c in candidates
    ]
    return dict(zip(ALBION.columns, values))


def parse_list_page(page: dict) -> dict:
    """Add `has_next` and `items` to a page. Items are table rows (None without a table), cards or URLs, by feed."""
    root = DomBuilder(page["html"]).root
    if page["feed"] == "bank_e":
        tables = find(root, "table")
        next_links = [
            link for link in find(root, "a") if "Next" in get_direct_text(link)
        ]
        row_elements = find(tables[0], "tr") if tables else []
        rows = [
            [cell_text(cell) for cell in find(row_element, "td", "th")]
            for row_element in row_elements
        ]
        items = [row for row in rows if row] if tables else None
        has_next = (
            bool(next_links)
            and "disabled" not in next_links[0].getAttribute("class").lower()
        )
    elif page["feed"] == "albion":
        next_links = [
            link
            for pager in find(root, css="pagination")
            for link in find(pager, "a", css="next")
        ]
        items = [parse_card(card) for card in find(root, css="property-card")]
        has_next = bool(next_links) and "disabled" not in next_links[0].getAttribute(
            "class"
        )
    else:
        links = [
            link
            for link in find(root, "a")
            if link.getAttribute("id").startswith("view_")
        ]
        items = [
            (
                urljoin(page["url"], a.getAttribute("href"))
                if a.hasAttribute("href")
                else None
            )
            for a in links
        ]
        has_next = any(
            element.getAttribute("id") == "linkFwd" for element in find(root)
        )
    return {**page, "items": items, "has_next": has_next}


def list_pages(data_dir: str, *feeds: str) -> list[dict]:
    """Return the deduplicated list pages in crawl order, each with `kept` and `stop_reason`."""
    raw_pages = sorted(
        read_rows(data_dir, "list_pages"), key=lambda page: page["page_no"]
    )
    duplicate_groups = grouped(raw_pages, "zone_id", "feed", "snapshot_date", "page_no")
    pages = [
        parse_list_page(page)
        for page, *_ in duplicate_groups
        if page["feed"] in (feeds or ("albion", "bank_e", "web3"))
    ]
    for crawl in grouped(pages, "zone_id", "feed", "snapshot_date"):
        stopped, previous_items = False, None
        for position, page in enumerate(crawl, 1):
            is_bank_feed = page["feed"] == "bank_e"
            stop_conditions = {
                "no_table": is_bank_feed and page["items"] is None,
                "repeated_page": is_bank_feed and page["items"] == previous_items,
                "last_page": not page["has_next"],
                "page_limit": is_bank_feed and position == 200,
            }
            reason = next(
                (
                    reason
                    for reason, applies in stop_conditions.items()
                    if applies and not stopped
                ),
                None,
            )
            page.update(
                stop_reason=reason,
                kept=not stopped and reason not in ("no_table", "repeated_page"),
            )
            stopped, previous_items = stopped or reason is not None, page["items"]
    return pages


def detail_pages(data_dir: str) -> list[dict]:
    """Return the deduplicated detail pages ordered by fetch time, with their labelled values extracted."""

    def get_single_child_text(node) -> str:
        if node.nodeName == "#text":
            return node.data
        return (
            get_single_child_text(node.firstChild) if len(node.childNodes) == 1 else ""
        )

    fetches = []
    for page, *_ in grouped(
        read_rows(data_dir, "detail_pages"),
        "zone_id",
        "snapshot_date",
        "url",
        "fetched_at",
    ):
        cells = find(DomBuilder(page["html"]).root, "td")
        for column, label in zip(WEB3.columns, LABELS):
            label_cells = [
                cell for cell in cells if label in get_single_child_text(cell)
            ][:1]
            value_cells = [
                node
                for cell in label_cells
                for node in iter_siblings(cell, "nextSibling")
                if node.nodeName == "td"
            ]
            page[column] = cell_text(value_cells[0]) if value_cells else ""
        fetches.append(page)
    return sorted(fetches, key=lambda page: page["fetched_at"])


def find_detail_fetches(details: list[dict], page: dict, url: str | None) -> list[dict]:
    join_key = (page["zone_id"], page["snapshot_date"], url)
    return [
        detail
        for detail in details
        if (detail["zone_id"], detail["snapshot_date"], detail["url"]) == join_key
    ]


def crawls(data_dir: str, *feeds: str) -> list[dict]:
    """Return each crawl with its `status` and raw `records`."""
    details, results = detail_pages(data_dir), []
    for pages in grouped(
        list_pages(data_dir, *feeds), "zone_id", "feed", "snapshot_date"
    ):
        crawl, status = (
            select_fields(pages[0], "zone_id", "feed", "snapshot_date"),
            "ok",
        )
        items = [item for page in pages if page["kept"] for item in page["items"]]
        if crawl["feed"] == "bank_e":
            status = (
                "no_rows"
                if not items
                else "wide_row" if max(map(len, items)) > len(items[0]) else "ok"
            )
            extracted = [
                map_cells_by_header(BANK_E, items[0], row)
                for row in items
                if row != items[0] and status == "ok"
            ]
        elif crawl["feed"] == "albion":
            extracted = [card for card in items if None not in card.values()]
        else:
            blank_record = dict.fromkeys(WEB3.columns, "")
            extracted = [
                select_fields(
                    [blank_record, *find_detail_fetches(details, crawl, url)][-1],
                    *WEB3.columns,
                )
                for url in items
            ]
        records = [
            {**crawl, "row_no": row_no, **record}
            for row_no, record in enumerate(extracted, 1)
        ]
        dropped_count = len(items) - len(extracted) if crawl["feed"] == "albion" else 0
        results.append(
            {
                **crawl,
                "status": status,
                "records": records,
                "dropped_count": dropped_count,
            }
        )
    return results


def link_detail_pairs(data_dir: str) -> list[dict]:
    details, rows = detail_pages(data_dir), []
    for page in list_pages(data_dir, "web3"):
        for link_no, url in enumerate(page["items"], 1):
            link = {
                **select_fields(page, "zone_id", "snapshot_date", "page_no"),
                "link_no": link_no,
                "url": url,
            }
            fetches = find_detail_fetches(details, page, url)
            fetches_in_window = [
                d
                for d in fetches
                if 0 <= (d["fetched_at"] - page["fetched_at"]).total_seconds() <= 3600
            ]
            for detail in fetches_in_window or [defaultdict(lambda: None)]:
                values = select_fields(detail, "auction_id", "submission_end_date")
                rows.append(
                    {**link, "detail_fetched_at": detail["fetched_at"], **values}
                )
    return rows
