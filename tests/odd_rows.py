"""Small synthetic tables of edge-case rows for the tests.

Values are sampled from short lists so that nulls, ties, duplicates and boundary values occur in combination.
"""

import random
from datetime import date, timedelta

from tests.support import parse_timestamp

_random_choice = random.Random(7).choice

ENGLISH_TEXT = "The worm spread to the bank. A botnet was behind it! Is the worm gone? Nobody knows."
KOREAN_TEXT = (
    "새로운 봇넷 공격이 여러 기관의 서버에서 확인되어 긴급 점검이 진행되고 있다."
)

TITLES = [
    None,
    "",
    "NA",
    "Worm",
    "worm",
    " Worm ",
    "Big data",
    'C++ loader, "new"',
    "봇넷 🚨",
]
TITLES += ["ADV-2024-0001\r\nadv-2024-00012"]
LINKS = [
    None,
    "",
    " ",
    "Worm",
    "https://a.test/1",
    "https://a.test/1 ",
    "https://a.test/2",
    "https://a.test/3",
]
SOURCES = [
    None,
    "",
    "https://x.kr.example/rss",
    "https://X.KR.EXAMPLE/rss",
    "https://y.test/?via=korea.test",
    "z",
]
SUMMARIES = [
    None,
    "",
    "leak found in a strategy paper",
    "the rat is 29 characters long",
    "\u3000the rat is 30 characters long.\x1f",
    ENGLISH_TEXT,
    ENGLISH_TEXT.replace("bank", "school"),
    f"\xa0{ENGLISH_TEXT}\n",
    "... !!! ??? 1234567890 1234567890 1234567890",
    "Der Wurm ist nicht in der Bank und die Lage ist ruhig.",
    "a a a a a a a a a a a a a a a a a a",
    "It is " + "very " * 70 + "long.\u2028So is the worm. ADV-2024-123",
    KOREAN_TEXT,
    f" {KOREAN_TEXT}\t",
    KOREAN_TEXT + " 둘째",
    KOREAN_TEXT + " 셋째",
    "가나다 the worm 1234567890 1234567890",
    "가나다 the worms 1234567890 1234567890",
]
HTML_SNIPPETS = [
    "a<br>b worm",
    "1 < 2 and 3 > 2 botnet",
    "x<a\nhref>y &amp; worm",
    "<b\r>wo</b>rm <",
]
HTML_SNIPPETS += ["\t a\xa0\u3000b\u200b rat\n"]
DATE_STRINGS = [
    None,
    "",
    "soon",
    "2024-03-09",
    "2024-03-10 02:30",
    "2024-03-08T00:00:00Z",
    "2024-03-07T23:59:59.999999Z",
    "2024-03-09T10:00:00.1234567-03:30",
    "2024-02-30 10:00:00",
    "2024-03-09 24:00:00",
    "2024-03-09 10:00:60",
    "2025-03-09T00:00+09:00",
    " sat, 9 MAR 24 10:00 pdt\n",
    "Mon, 04 Mar 2024 10:00:00 +0530",
    "31 Apr 2024 10:00:00 GMT",
    "9 Mar 2024 10:00:00 XYZ",
]
CALL_MINUTES = [0, 10, 19, 20, 29, 39, 50, 3000]
ERRORS = [
    None,
    None,
    None,
    "",
    "timeout",
    "QUOTA spent",
    "Rate limit hit",
    "rate-limited",
]

CSV_HEADER = "Date,Time,Title,Link,Summary,Source"
CSV_CONTENTS = [
    f'\ufeff{CSV_HEADER}\r\n2024-01-26,10:00:00,Worm,l1,"{ENGLISH_TEXT}",s\r\n\r\n'
    f'2024-01-27,09:00:00,"a ""b""\r\nc",l2,{KOREAN_TEXT},s\r\n'.encode(),
    f"{CSV_HEADER}\n2024-02-30,10:00:00,NA,,{ENGLISH_TEXT},back\\slash\n"
    "2024-01-28,10:00:00,Worm,l1,newer copy,s\n,,, \n".encode(),
    b"Link,Title,Title,Time,Note,Date\nl3, first ,second,23:59:59,n,2024-01-26\n"
    b"l4\nl5,t,t,1:00:00,n,2024-01-26",
    f"{CSV_HEADER}\n".encode(),
    b"",
    "\ufeff\r\n\n".encode(),
    f'{CSV_HEADER}\n2024-01-26,10:00:00,"cut off'.encode(),
    f"{CSV_HEADER}\n1,2,3,4,5,6,7\n".encode(),
    f"{CSV_HEADER}\n2024-01-26,10:00:00,봇넷,l,s,s\n".encode("euc-kr"),
]

_RSS_TEMPLATE = (
    "<rss xmlns:x='urn:x'><channel><title>c</title><item><x:title>no</x:title><title> {0} </title><title>no</title>"
    "<link>https://a.test/?a=1&amp;b=2</link><description><![CDATA[<p>{1}\r\n</p>]]></description>"
    "<pubDate>Mon, 25 Mar 2024 10:00:00 KST</pubDate></item><item/>"
    "<item><title>&amp;lt;worm&gt;</title></item></channel></rss>"
)
_ATOM_FEED = (
    "<feed xmlns='urn:atom'><entry><title>Worm é</title><link rel='self' href='no'/><link href=' l '/><link href='no'/>"
    f"<updated>2024-03-25</updated><summary>{ENGLISH_TEXT}</summary></entry></feed>"
)
FEED_PAYLOADS = [
    _RSS_TEMPLATE.format("Worm", ENGLISH_TEXT).encode(),
    (
        "\ufeff<?xml version='1.0' encoding='utf-8'?>"
        + _RSS_TEMPLATE.format("Botnet", ENGLISH_TEXT)
    ).encode(),
    (
        '<?xml version="1.0" encoding="EUC-KR"?>'
        + _RSS_TEMPLATE.format("봇넷", KOREAN_TEXT)
    ).encode("euc-kr"),
    ('<?xml version="1.0" encoding="ISO-8859-1"?>' + _ATOM_FEED).encode("latin-1"),
    ('<?xml version="1.0" encoding="x-none"?>' + _ATOM_FEED).encode(),
    _ATOM_FEED.encode("latin-1"),
    _ATOM_FEED[:-9].encode(),
    _RSS_TEMPLATE.format("a&nbsp;b", "").encode(),
    _RSS_TEMPLATE.format("a & b", "").encode(),
    b"<html><body>503</body></html>",
    b"<rss><channel/></rss>",
    b"",
    None,
]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::5]


def _random_timestamp_after(start: str, **offset_choices: list[int]):
    return parse_timestamp(start) + timedelta(
        **{unit: _random_choice(values) for unit, values in offset_choices.items()}
    )


def _article(article_id: int) -> dict:
    collection_date = date(2024, 2, 1) + timedelta(
        days=_random_choice([0, 1, 2, 3, 18, 19, 24, 25, 26, 28, 32, 33, 41])
    )
    collected_at = _random_timestamp_after(
        str(collection_date), hours=[-10, -9, 0, 0, 15]
    )
    age = timedelta(
        hours=_random_choice([-9000, 0, 3, 48]),
        microseconds=_random_choice([-1, 0, 0, 1]),
    )
    return {
        "article_id": article_id,
        "collection_date": collection_date,
        "collected_at": collected_at,
        "published_at": _random_choice([None, collected_at - age, collected_at - age]),
        "title": _random_choice([*TITLES, f"story {article_id}"]),
        "link": _random_choice([*LINKS, f"link {article_id // 40}"]),
        "summary": _random_choice(SUMMARIES[:7]),
        "source": _random_choice(SOURCES),
    }


def _entry(entry_id: int) -> dict:
    feed_pos = _random_choice([2, 3, 4, 5])
    return {
        "entry_id": entry_id,
        "collected_at": _random_timestamp_after(
            "2024-03-10", hours=[0, 0, 14, 15] + [90] * (feed_pos != 3)
        ),
        "feed_pos": feed_pos,
        "entry_pos": _random_choice([0, 1]),
        "feed_url": SOURCES[feed_pos],
        "title_raw": _random_choice(TITLES + HTML_SNIPPETS),
        "link": _random_choice(LINKS),
        "summary_raw": _random_choice(SUMMARIES + HTML_SNIPPETS),
        "published_parsed": _random_choice(
            [None] * 5
            + [parse_timestamp("1970-01-01"), parse_timestamp("2024-03-09T17:30:00.5")]
        ),
        "published_raw": _random_choice(DATE_STRINGS),
    }


def _files(file_names: list[str]) -> list[dict]:
    paths = [
        (f"desk {desk}/../x", name)
        for desk in range(14)
        for name in file_names
        if _random_choice([True, True, False])
    ]
    return [
        {
            "file_id": file_id,
            "folder": folder,
            "file_name": name,
            "modified_at": _random_timestamp_after("2024-02-01", hours=[0, 1]),
            "content": _random_choice(CSV_CONTENTS[:3] * 2 + CSV_CONTENTS),
        }
        for file_id, (folder, name) in enumerate(paths)
    ]


EDGE_CASE_TABLES = {
    "feeds": [(0, "silent"), (2, SOURCES[2]), (3, SOURCES[2]), (4, SOURCES[4])],
    "keywords": [
        ("Worm", "botnets"),
        ("WORM", "pests"),
        ("Botnet", "botnets"),
        ("net", None),
        ("RAT", "pests"),
        ("Data leak", "leaks"),
        ("C++ loader", None),
        ("봇넷", "botnets"),
        ("never.*seen", "unused"),
    ],
    "stop_words": [
        ("en", "the"),
        ("en", "The"),
        ("en", "is"),
        ("en", "a"),
        ("en", "in"),
        ("es", "a"),
        ("de", "der"),
    ],
    "feed_payloads": _with_duplicates(
        [
            {
                "snapshot_id": snapshot_id,
                "collected_at": _random_timestamp_after(
                    "2024-03-18", hours=[0, 20, 68, 69, 170, 207]
                ),
                "feed_pos": _random_choice([2, 3, 4, 9]),
                "payload": _random_choice(FEED_PAYLOADS),
                "error": _random_choice([None] * 5 + ["", "timeout"]),
            }
            for snapshot_id in range(90)
        ]
    ),
    "feed_entries": _with_duplicates([_entry(entry_id) for entry_id in range(250)]),
    "articles": [_article(article_id) for article_id in range(-20, 300)],
    "daily_files": _files(
        [
            f"daily_news_2024-{day}.csv"
            for day in ("01-24", "01-25", "01-28", "02-01", "02-02", "02-30", "1-26")
        ]
        + ["daily_news_2024-01-26.csv.bak", "notes.csv"]
    ),
    "report_files": _files(
        ["a.csv", "b.csv", "c.CSV", "ai_insight_summary_b_en_only.csv", "notes.txt"]
    ),
    "report_rows": [
        {
            "report_id": report_id,
            "article_no": 2 + row_index + row_index // 2,
            "pub_date": _random_choice(
                [
                    None,
                    "2024-02-30",
                    "2024-1-1",
                    "2024-01-01",
                    "2024-01-01",
                    "2024-01-02",
                ]
            ),
            "pub_time": _random_choice(["", "10:00:00", "10:00:00", "10:00:01"]),
            "title": _random_choice(TITLES),
            "link": _random_choice(LINKS),
            "summary": _random_choice(SUMMARIES) if n_rows > 1 else None,
            "source": _random_choice(SOURCES),
        }
        for report_id, n_rows in enumerate([1, 2, 12, 70])
        for row_index in range(n_rows)
    ],
    "translations": [
        (1, parse_timestamp("2024-01-01"), KOREAN_TEXT, "older reply", None),
        (
            3,
            parse_timestamp("2024-01-02"),
            KOREAN_TEXT,
            "A botnet was behind the worm at the bank.",
            None,
        ),
        (2, parse_timestamp("2024-01-02"), KOREAN_TEXT, "same time, lower id", None),
        (4, parse_timestamp("2024-01-03"), KOREAN_TEXT, "later, but with an error", ""),
        (5, parse_timestamp("2024-01-03"), KOREAN_TEXT + " 둘째", "", None),
        (6, parse_timestamp("2024-01-03"), KOREAN_TEXT + " 셋째", None, None),
        (7, parse_timestamp("2024-01-03"), KOREAN_TEXT + " 셋째 ", "padded text", None),
        (8, parse_timestamp("2024-01-03"), None, "no text", None),
        (
            9,
            parse_timestamp("2024-01-03"),
            ENGLISH_TEXT,
            "English is never translated",
            None,
        ),
        (
            10,
            parse_timestamp("2024-01-03"),
            "ADV-2024-0001 결함",
            "ADV-2024 결함 있음",
            None,
        ),
    ],
    "model_calls": _with_duplicates(
        [
            {
                "call_id": call_id,
                "called_at": _random_timestamp_after(
                    "2024-01-01T14:40", minutes=CALL_MINUTES, microseconds=[-1, 0]
                ),
                "task": _random_choice(["insight", "insight", "briefing", ""]),
                "report_id": _random_choice([0, 2, 3, 3, *range(5, 12)]),
                "article_no": _random_choice([None, 2, 5, 8, 11, 14]),
                "response": _random_choice(
                    [
                        None,
                        "",
                        "the a",
                        " Worm ate BANK ",
                        f"\n## 1. {KOREAN_TEXT}\n2.x\r3. y\n** 4. 결론",
                        "1. 봇넷 " + KOREAN_TEXT,
                    ]
                    + ["CONCLUSIONS: see Article [3], 기사12 and article x"]
                ),
                "error": _random_choice(ERRORS),
            }
            for call_id in range(200)
        ]
    ),
    "reviewed_articles": [
        {
            "review_id": review_id,
            "title": _random_choice(TITLES),
            "summary": _random_choice(SUMMARIES),
            "lang": _random_choice([None, "", "en", "ko"]),
            "relevant": _random_choice([None, False] + [True] * 12),
            "theme": _random_choice([None, "botnets", "leaks"]),
            "held_out": _random_choice([False, False, True]),
        }
        for review_id in range(200)
    ],
    "entities": [
        (1, "group", "WORM", ["worm", None, "", "봇넷"]),
        (2, "group", "Big", None),
        (3, "product", "Big data", []),
        (4, "product", "C++ loader", ["loader"]),
        (5, "organization", "Bank", ["기관"]),
        (6, "organization", "The Bank", ["은행"]),
        (7, "subject", "Botnet", ["봇넷", "좀비망"]),
        (8, "product", "Bot", ["서버"]),
        (9, "organization", "Nobody & Co. (Seoul)", None),
        (10, "product", "botnet", None),
    ],
    "briefing_drafts": [
        (
            1,
            3,
            "은행은 털렸다.\r\n## 1. **좀비망**\r\n2. 좀비망\n3. \n4. ** **\n5.no\n* 6. BIG DATA \n7. Invented",
        ),
        (2, 3, "NOBODY & CO. (SEOUL), the bank2 and 기관들"),
        (3, 99, "The Bank.\n1. worm"),
        (4, 2, None),
        (5, 2, "1. bot"),
    ],
}
