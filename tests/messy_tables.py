"""Generate small random tables with a high proportion of edge-case and malformed values.

All names, addresses and corrupted texts are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from html import escape
from itertools import product

from auctionlake.feeds import ALBION, BANK_E, FEEDS, WEB3, Feed
from tests.support import at, june

EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    "null",
    "-",
    "--",
    " ",
    "\u00a0",
    " NA",
    "N/A,NA",
    "#N/A",
    "Na",
    ' said "so", twice ',
    '"',
    '""',
    "line\nbreak",
    "two\r\nends\r",
    "back\\slash\\",
    "#remark",
    "\tTab\t",
    "É\u2003é",
    "🔑",
    "\uffff",
    "\u001f",
]
NAMES = [
    "Orvel Bank",
    "ORVEL  BANK",
    " orvel\u00a0bank",
    "Orvel Banks",
    "Orvol Banks",
    "Orvel Bnak",
    "Orvél Bank",
    "Orve🔑 Bank",
    "Kel Bank",
    "Kel Ban",
    "Kal Ban",
    "Kel Bank.",
]
ORGANISATION_CHAINS = [
    "Govt of Tor||Ports||East",
    "Govt of Tor (UT)\u00a0||Ports",
    "Board||Dept, Govt of Vel||West||Depot",
    "A|B|C|D",
    "A||B||Govt of Tor",
    "GOVT OF TOR",
    "Govt of ||X",
    "Govt of NA",
    "||||",
    " A |||| B ||",
    "A|||B",
]
PRICES = [
    "1,00,000",
    "1,00,000",
    "₹ 100000.00",
    "Rs.1,,00,000.0",
    "\u00a04,50,000\n",
    "20,000",
    "9,00,000.55",
    "0.00",
    "007",
    "999999999999999.99",
    "1000000000000000",
    "12.5 Lakh",
    "1,000.",
    ",100",
    "100,",
    "₹  5",
    "-5",
    "१२३",
    "1.005",
]
ASSETS = [
    "Flat of 450 sq ft",
    "Plot 1,200 sq ft and 80.5 SQ\nM",
    "0 sq m then 5 sq m",
    "1234567890 sq m",
    "no. 1.2.3 sq ft",
    "Re-auction of lot {}. Shed 90\u00a0sq\u00a0metres",
    "Re-auction of lot {}",
    "Re-auction of lot {}x",
    "Re-auction of lot x. Re-auction of lot {}",
    "re-auction of lot {}",
]
TIME_STRINGS = [
    "12:00 AM",
    "12:30 am",
    "9:5 AM",
    "11:59 PM",
    "12:00 pm",
    "02:30\u00a0AM",
    "13:00 PM",
    "0:30 AM",
    "09:60 AM",
]
DATE_FORMATS = {
    "ibbi": ["{:%d-%m-%Y}", "{0.day}-{0.month}-{0.year}"],
    "albion": ["{:%d/%m/%Y}", "{0.day}/{0.month}/{0.year}"],
    "bank_e": ["{:%d %b %Y}", "{0.day}\u00a0 {0:%b}\n{0.year}"],
    "web3": ["{:%d-%b-%Y} ", "{0.day}-{0:%b}-{0.year} \t"],
}
LABELS = [
    field.header + (" in ₹" if field.column.endswith(("amount", "price")) else "")
    for field in WEB3.fields
]


def build(seed: int) -> dict[str, list[dict]]:
    generator = MessyDataGenerator(seed)
    return {
        **generator.stored_snapshots(),
        **generator.captured_pages(),
        "landed_files": generator.landed_files(),
        "subscriptions": generator.subscriptions(),
        "browse_requests": generator.browse_requests(),
    }


class MessyDataGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def date_text(self, feed: Feed, base_day: int) -> str:
        # 9 March is the DST transition in the test time zone, so 02:00-02:59 does not exist on that day.
        day = (
            datetime(2025, 3, 9)
            if self.chance(0.08)
            else at(base_day) + timedelta(days=self.randint(-2, 9))
        )
        text = self.choice(DATE_FORMATS[feed.name]).format(day) + (
            self.choice(TIME_STRINGS) if feed is WEB3 else ""
        )
        corrupted_texts = [
            f" {text}",
            f"{text} ",
            f"{text}\n",
            f"31{text[2:]}",
            f"0{text}",
            text.upper(),
            text.replace("Jun", "June"),
            *(
                text.replace("2025", year)
                for year in ("25", "0000", "1500", "9999", "20255")
            ),
        ]
        return self.choice(corrupted_texts) if self.chance(0.2) else text

    def field(self, feed: Feed, column: str, base_day: int) -> str | None:
        if self.chance(0.12):
            return self.choice(EDGE_CASE_TEXTS)
        if "date" in column:
            return self.date_text(feed, base_day)
        value_pools = {
            ("auction_id", "cin_no"): [
                "1",
                "01",
                *(str(self.randint(1, limit)) for limit in (8, 8, 90, 90, 90)),
            ],
            ("organisation", "bank_name", "corporate_debtor"): NAMES + NAMES[:1] * 12,
            ("city", "property_location"): [
                "Tor",
                "Tor",
                " TOR ",
                "Tor , Vel",
                ", Vel",
            ],
            ("reserve_price", "starting_price", "emd", "emd_amount"): PRICES
            + PRICES[:6] * 4,
            ("organisation_chain",): ORGANISATION_CHAINS,
            ("asset",): [asset.format(self.randint(1, 90)) for asset in ASSETS],
            ("heading",): ["Flat in Tor", "\u00a0 Flat,\nlarge", "NA plot"],
        }
        return self.choice(
            next(
                (pool for columns, pool in value_pools.items() if column in columns),
                ["Flat", "FLAT ", "Land"],
            )
        )

    def record(self, feed: Feed, base_day: int) -> dict:
        return {column: self.field(feed, column, base_day) for column in feed.columns}

    def next_records(
        self, feed: Feed, day: int, previous_records: list[dict]
    ) -> list[dict]:
        retained = [dict(record) for record in previous_records if self.chance(0.6)]
        for record in self.sample(retained, len(retained) // 3):
            column = self.choice(feed.columns)
            record[column] = self.field(feed, column, day)
        updated_records = (
            retained
            + [self.record(feed, day) for _ in range(self.randint(1, 9))]
            + retained[:1]
        )
        return self.choice(
            [
                previous_records,
                previous_records,
                previous_records[::-1],
                [],
                *[updated_records] * 7,
            ]
        )

    def stored_snapshots(self) -> dict[str, list[dict]]:
        tables = {f"{feed.name}_records": [] for feed in FEEDS}
        snapshots = [
            {
                "zone_id": 7,
                "feed": "other",
                "snapshot_date": june(12),
                "arrived_at": at(12),
            }
        ]
        for zone_id, feed in product((1, 2, 3, 2**40), FEEDS):
            records = []
            for day in sorted(
                self.sample(range(5, 20), self.choice([0, 2, 12, 13, 14]))
            ):
                arrived_at = at(
                    day + self.choice([0, 0, 0, 3, -1]), self.choice([0, 6, 23])
                )
                snapshot_metadata = {
                    "zone_id": zone_id,
                    "snapshot_date": june(day),
                    "arrived_at": arrived_at,
                }
                if self.chance(0.9):
                    snapshots.append({**snapshot_metadata, "feed": feed.name})
                records = self.next_records(feed, day, records)
                row_numbers = sorted(
                    self.sample(
                        range(1, self.choice([len(records) + 1, 300_000])), len(records)
                    )
                )
                tables[f"{feed.name}_records"] += [
                    {**snapshot_metadata, "row_no": row_no, **record}
                    for row_no, record in zip(row_numbers, records)
                ]
        return {
            **tables,
            "feed_snapshots": [
                {"snapshot_id": i, **row} for i, row in enumerate(snapshots)
            ],
        }

    def layout(self, feed: Feed) -> list[tuple[str, str]]:
        """Return the (column, header) pairs for one file or crawl, with random schema drift.

        Columns may be swapped, added (possibly with a duplicate header) or dropped.
        """
        layout = [(field.column, field.header) for field in feed.fields]
        if self.chance(0.3):
            layout[1], layout[3] = layout[3], layout[1]
        if self.chance(0.3):
            layout.append(
                ("remarks", self.choice(["Remarks", "", layout[1][1], "Two\nlines"]))
            )
        if self.chance(0.1):
            del layout[self.randrange(len(layout))]
        return layout

    def file_text(self, feed: Feed) -> str:
        def format_field(value: str | None) -> str:
            value = value or ""
            can_skip_quotes = not value.startswith('"') and not set(value) & {
                feed.separator,
                "\n",
            }
            return (
                value
                if can_skip_quotes and self.chance(0.8)
                else '"' + value.replace('"', '""') + '"'
            )

        layout = self.layout(feed)
        lines = [[format_field(header) for _, header in layout]]
        for _ in range(self.randint(0, 6)):
            fields = [
                format_field(self.field(feed, column, 22)) for column, _ in layout
            ]
            short_row, wide_row = fields[:2], [*fields, ""]
            malformed_rows = [
                short_row,
                short_row,
                [],
                [" "],
                ['""'],
                [""] * len(fields),
                ['"a"b"c', *fields[1:]],
                wide_row,
            ]
            lines.append(self.choice(malformed_rows) if self.chance(0.25) else fields)
        newline = self.choice(["\n", "\r\n"])
        text = self.choice(["", "", "\ufeff", "\ufeff\n"]) + newline.join(
            map(feed.separator.join, lines)
        )
        corrupted_texts = [
            "",
            "\ufeff",
            "\r\n\n",
            f'{text}{newline}"cut off',
            f'"{text}',
            f"{text}\r",
        ]
        return (
            self.choice(corrupted_texts)
            if self.chance(0.15)
            else text + newline * self.randint(0, 2)
        )

    def landed_files(self) -> list[dict]:
        files = [
            {
                "file_id": 0,
                "zone_id": 9,
                "file_name": "notes.txt",
                "arrived_at": at(20),
                "file_text": "",
            }
        ]
        for file_id in self.sample(range(1, 999), 110):
            feed = self.choice(FEEDS)
            name = f"{feed.name}_auctions_202506{self.choice([15, 17, 21, 22, 22, 23, 24, 31])}.{feed.extension}"
            invalid_names = [
                f"{name}.part",
                f"{name}\n",
                f"copy_{name}",
                name.upper(),
                f"{name[:-3]}txt",
            ]
            files.append(
                {
                    "file_id": file_id,
                    "zone_id": self.choice(
                        [1, 1, 1, 1, 2, 2, 2, 3, 3, self.randint(4, 8)]
                    ),
                    "file_name": (
                        self.choice(invalid_names) if self.chance(0.1) else name
                    ),
                    "arrived_at": at(self.randint(20, 23), self.choice([5, 6])),
                    "file_text": self.file_text(feed),
                }
            )
        return files

    def marked_up(self, value: str | None) -> str:
        text = escape(value or "")
        templates = ["{}", "{}", "\n <B>{}</b>&nbsp;", "<i>{}"]
        templates += ["{}<!-- <td>x</td> -->", "{}<br> z", "{}<script>'<p>'</script>"]
        return self.choice(templates).format(text)

    def lot_page(self, layout: list[tuple[str, str]]) -> str:
        rows = [[header for _, header in layout]] if self.chance(0.95) else []
        for _ in range(self.randint(0, 3)):
            cells = [
                self.marked_up(self.field(BANK_E, column, 24)) for column, _ in layout
            ]
            rows.append(
                self.choice([cells[:4], [], [""] * 3, [*cells, ""]])
                if self.chance(0.15)
                else cells
            )
        body = "".join(
            "<tr>" + "".join(f"<TD title='a>b'>{cell}</td>" for cell in row) + "</tr>"
            for row in rows
        )
        last_page_controls = [
            '<a class="x isDisabled">Next</a><a>Next</a>',
            "<span>Next</span>",
            "<a>next</a>",
        ]
        pagination = (
            self.choice(last_page_controls)
            if self.chance(0.15)
            else "<a>Back</a><a href=/next/><img> Next &raquo;</a>"
        )
        return f"<!-- <table></table> --><table>{body}</table>{pagination}<table><tr><td>{self.random()}</table>"

    def card_page(self) -> str:
        cards = []
        for _ in range(self.randint(0, 4)):
            values = {
                column: self.marked_up(value)
                for column, value in self.record(ALBION, 24).items()
            }
            parts = [
                "<H2>{heading}</H2>",
                "<small class=reserve_price_note>x</small><span class='big reserve_price'>{reserve_price}</span>",
                '<div class="a\tproperty-location">{property_location}</div>',
                "<div><p>x</p><p> Auction ID :</p><hr><p>{auction_id}</div>",
                "<div><p>Bank Name</p><p>x</p><div>{bank_name}</div></div>",
                "<div><p><b>Auction Date</b></p><p>x</p></div><div><p>Auction Date</p><p>{auction_date}</p></div>",
            ]
            card_class = self.choice(
                [
                    "property-card",
                    "x property-card",
                    "x property-card",
                    "property-card-ad",
                ]
            )
            inner_html = "".join(part for part in parts if self.chance(0.95)).format(
                **values
            )
            cards.append(f'<article class="{card_class}">{inner_html}</article>')
        next_link_class = (
            self.choice(["next disabled", "nexts"])
            if self.chance(0.2)
            else "next Disabled"
        )
        return f"<a class=next></a>{''.join(cards)}<ul class=pagination><li><a class='{next_link_class}'></a></ul>"

    def link_page(self) -> str:
        hrefs = ['href="view?lot={}&amp;m=1"', "HREF='../app/./view?lot={}&m=1'"]
        hrefs += ["href=//site.test/app/view?lot={}&m=1", ""]
        ids = ["view_", "view_", "view_1", "View_"]
        links = [
            f"<a id={self.choice(ids)} {self.choice(hrefs).format(self.randint(1, 9))}>"
            for _ in range(self.randint(0, 4))
        ]
        return "</a>".join(
            [*links, f"<span id={'linkFwdOff' if self.chance(0.2) else 'linkFwd'}>"]
        )

    def detail_page(self) -> str | None:
        label_templates = [
            "{}",
            "{}",
            "{}",
            "<b><i>{} :</i></b>",
            "{} <sup>*</sup>",
            "Old {}",
            "<!-- x -->{}",
        ]
        rows = [
            f"<tr><td>{self.choice(label_templates).format(label)}</td><th>:</th><td>{self.marked_up(value)}</td></tr>"
            for label, value in zip(LABELS, self.record(WEB3, 24).values())
        ]
        label_only_row = "<tr><td>Auction ID</td></tr>" if self.chance(0.1) else ""
        page = f"<table><tr><td><table>{label_only_row}{''.join(rows)}</table></td><td>Print</td></tr></table>"
        return self.choice([None, "<h1>Busy</h1>"]) if self.chance(0.2) else page

    def captured_pages(self) -> dict[str, list[dict]]:
        list_pages, detail_pages = [], []
        for zone_id, day in product((1, 2, 5), range(22, 26)):
            crawl_key = {"zone_id": zone_id, "snapshot_date": june(day)}
            for feed in self.sample(["bank_e", "albion", "web3", "other"], 3):
                layout, html = self.layout(BANK_E), None
                for page_no in sorted(
                    self.sample(range(1, self.choice([9, 300_000])), self.randint(1, 7))
                ):
                    new_html = {
                        "albion": self.card_page(),
                        "web3": self.link_page(),
                    }.get(feed, self.lot_page(layout))
                    html = (
                        self.choice([html, html, None, "<h1>Busy</h1>"])
                        if self.chance(0.15)
                        else new_html
                    )
                    fetch_metadata = {
                        "url": f"https://site.test/app/list?page={page_no}",
                        "fetched_at": at(24, 6, 30),
                    }
                    list_pages.append(
                        {
                            **crawl_key,
                            **fetch_metadata,
                            "feed": feed,
                            "page_no": page_no,
                            "html": html,
                        }
                    )
            for lot in range(1, 11):
                for minutes in self.sample([-1, 0, 29, 30, 60, 61], self.randint(0, 3)):
                    url = f"https://site.test/app/view?lot={lot}&m=1"
                    fetched_at = at(24, 6, 30) + timedelta(minutes=minutes)
                    detail_pages.append(
                        {
                            **crawl_key,
                            "url": url,
                            "fetched_at": fetched_at,
                            "html": self.detail_page(),
                        }
                    )
        return {
            "list_pages": self.with_copies(list_pages),
            "detail_pages": self.with_copies(detail_pages),
        }

    def subscriptions(self) -> list[dict]:
        valid_recipients = [
            "a@x.test",
            "A@X.test,a@x.test",
            "\u00a0b@x.test , ,c@x.test\n",
            "a@x.test;b@x.test",
            "c@x.test,",
        ]
        return [
            {
                "subscription_id": i - 5,
                "zone_id": self.choice([1, 1, 2, 3, 2**40, self.randint(4, 9)]),
                "sender": self.choice([None, "", " ", *["alerts@x.test"] * 12]),
                "recipients": self.choice(
                    [None, " , ", "a@x.test,b", "a＠x.test", *valid_recipients * 4]
                ),
                "days_threshold": self.choice(
                    [None, -1, -(2**31), 0, 1, 3, 7, 30, 2**31 - 1]
                ),
            }
            for i in range(70)
        ]

    def browse_requests(self) -> list[dict]:
        day_bounds = [None, -(2**31), -3, 0, 0, 2, 7, 2**31 - 1]
        requests = [
            {
                "request_id": request_id,
                "zone_id": self.choice([1, 1, 2, 3, 7, 99]),
                "requested_at": at(self.randint(3, 21), self.choice([0, 23])),
                "source_choice": self.choice(
                    [
                        None,
                        "All",
                        "All",
                        "all",
                        "ibbi",
                        *(feed.source for feed in FEEDS),
                    ]
                ),
                "min_days": self.choice(day_bounds),
                "max_days": self.choice(day_bounds),
            }
            for request_id in range(200)
        ]
        return self.with_copies(requests)
