"""Naive row-by-row reference implementations of logic that SQL cannot express. They share no code with the library."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from email.utils import parsedate_to_datetime
from itertools import groupby
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

from tests.support import read_table_rows

SEOUL = ZoneInfo("Asia/Seoul")
CSV_HEADERS = {
    "pub_date": "Date",
    "pub_time": "Time",
    "title": "Title",
    "link": "Link",
    "summary": "Summary",
    "source": "Source",
}
ARTICLE_BLOCK_TEMPLATE = (
    "--- Article {article_no} ---\nTitle: {title}\nBody: {body_en}\n"
)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_columns(row, *names):
    return {name: row[name] for name in names}


def clean_text(text):
    return " ".join(re.sub("<[^>\n]*>", "", text).split())


def words(text):
    runs = groupby(text or "", lambda char: char.isalpha() or char.isdecimal())
    return ["".join(run).lower() for is_word, run in runs if is_word]


def keywords(folder):
    return sorted(
        {row["keyword"].lower() for row in read_table_rows(folder, "keywords")}
    )


def hits(keyword_list, title, body):
    return [
        keyword
        for keyword in keyword_list
        if keyword in f"{title or ''} {body or ''}".lower()
    ]


def add_english_bodies(folder, rows):
    """Yield each row with its title and summary trimmed, and with ``lang`` and ``body_en`` added."""
    stop_words = {
        (row["lang"], row["word"].lower())
        for row in read_table_rows(folder, "stop_words")
    }
    translation_log = sorted(
        read_table_rows(folder, "translations"),
        key=lambda row: (row["translated_at"], row["translation_id"]),
    )
    translations = {
        row["text"]: row["text_en"]
        for row in translation_log
        if row["error"] is None and row["text_en"] is not None
    }

    def detect_language(text):
        letters = [char for char in text if char.isalpha()]
        if letters and 10 * sum("가" <= char <= "힣" for char in letters) >= 3 * len(
            letters
        ):
            return "ko"
        counts, scores = Counter(words(text)), Counter()
        for lang, word in stop_words:
            scores[lang] += counts[word]
        return min(+scores, key=lambda lang: (-scores[lang], lang), default=None)

    for row in rows:
        summary = (row["summary"] or "").strip()
        lang = detect_language(summary) if len(summary) >= 30 else None
        body = {"en": summary, "ko": translations.get(summary)}.get(lang)
        yield row | {
            "title": (row["title"] or "").strip(),
            "summary": summary,
            "lang": lang,
            "body_en": body,
        }


def build_corpus(articles):
    sorted_articles = sorted(articles, key=lambda row: row["article_no"])
    return "\n\n".join(ARTICLE_BLOCK_TEMPLATE.format(**row) for row in sorted_articles)


def parse_csv_rows(content):
    """Parse CSV bytes into ``(outcome, rows)``, with the header as the first row."""
    try:
        text = content.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return "unreadable", []
    if text.count('"') % 2:
        return "unreadable", []
    rows = [[]]
    for field, delimiter in re.findall(
        r'((?:"[^"]*")+|[^,\r\n]*)(,|\r?\n)', text + "\n"
    ):
        if field or rows[-1] or delimiter == ",":
            rows[-1].append(
                field[1:-1].replace('""', '"') if field.startswith('"') else field
            )
            rows += [] if delimiter == "," else [[]]
    header, *records = rows[:-1] or [None]
    if header is None:
        return "empty", []
    if any(len(record) > len(header) for record in records):
        return "unreadable", []
    return "loaded", [header, *records]


def read_csv(content):
    """Parse CSV bytes into ``(outcome, records)``, with each record keyed by column name."""
    outcome, rows = parse_csv_rows(content)
    header, *records = rows or [[]]
    record_dicts = [
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in records
    ]
    return outcome, [
        {column: record.get(name, "") for column, name in CSV_HEADERS.items()}
        for record in record_dicts
    ]


def parse_csv_timestamp(record):
    text = f"{record['pub_date']} {record['pub_time']}"
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp.replace(tzinfo=SEOUL) if str(timestamp) == text else None


def daily_files(folder):
    oldest_first = sorted(
        read_table_rows(folder, "daily_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    latest_files = {(file["file_name"], file["folder"]): file for file in oldest_first}
    for _, file in sorted(latest_files.items()):
        try:
            day = date.fromisoformat(file["file_name"][11:21])
        except ValueError:
            continue
        if file["file_name"] == f"daily_news_{day}.csv":
            yield file | dict(
                zip(["day", "outcome", "records"], [day, *read_csv(file["content"])])
            )


def read_latest_reports(folder):
    """Yield the key columns and numbered records of each folder's latest report, if it is readable."""
    candidates = [
        file
        for file in read_table_rows(folder, "report_files")
        if file["file_name"].endswith(".csv")
        and not file["file_name"].startswith("ai_insight_summary_")
    ]
    for files in group_rows(candidates, lambda file: file["folder"]).values():
        latest_file = max(
            files, key=lambda file: (file["modified_at"], file["file_name"])
        )
        outcome, records = read_csv(latest_file["content"])
        if outcome == "loaded":
            report_key = select_columns(latest_file, "folder", "file_name")
            yield report_key, [
                report_key | record | {"article_no": article_no}
                for article_no, record in enumerate(records, 1)
            ]


def read_feed(payload, error):
    """Parse a feed snapshot into ``(charset, status, entries)``."""
    if error is not None or not payload:
        return None, "empty" if error is None and payload == b"" else "fetch_failed", []
    payload = payload.removeprefix("\ufeff".encode())
    declaration = (
        payload.partition(b"?>")[0] + b"?>" if payload.startswith(b"<?xml") else b""
    )
    charset = [
        *re.findall(r"encoding=.([\w-]+)", declaration.decode("latin-1")),
        "UTF-8",
    ][0].upper()
    try:
        root = minidom.parseString(
            payload[len(declaration) :].decode(charset)
        ).documentElement
    except (LookupError, UnicodeDecodeError):
        return charset, "undecodable", []
    except ExpatError:
        return charset, "malformed", []

    def find_children(parents, name):
        return [
            child
            for parent in parents
            for child in parent.childNodes
            if child.nodeName == name
        ]

    def get_text(item, name):
        return "".join(
            node.data
            for child in find_children([item], name)[:1]
            for node in child.childNodes
        ).strip()

    def get_href(item):
        links = find_children([item], "link")
        alternate_links = [
            link
            for link in links
            if not link.hasAttribute("rel") or link.getAttribute("rel") == "alternate"
        ]
        return (
            alternate_links[0].getAttribute("href").strip() if alternate_links else ""
        )

    if root.tagName == "rss":
        items = find_children(find_children([root], "channel"), "item")
        values = [
            [
                get_text(item, name)
                for name in ("title", "link", "description", "pubDate")
            ]
            for item in items
        ]
    elif root.tagName == "feed":
        items = find_children([root], "entry")
        values = [
            [
                get_text(item, "title"),
                get_href(item),
                get_text(item, "summary"),
                get_text(item, "published"),
            ]
            for item in items
        ]
    else:
        return charset, "not_feed", []
    return (
        charset,
        "ok",
        [
            dict(zip(["title_raw", "link", "summary_raw", "published_raw"], row))
            for row in values
        ],
    )


def snapshots(folder):
    urls = {
        row["feed_pos"]: row["feed_url"] for row in read_table_rows(folder, "feeds")
    }
    for row in {
        row["snapshot_id"]: row for row in read_table_rows(folder, "feed_payloads")
    }.values():
        if row["feed_pos"] in urls:
            parsed = dict(
                zip(
                    ["charset", "status", "entries"],
                    read_feed(row["payload"], row["error"]),
                )
            )
            day = row["collected_at"].astimezone(SEOUL).date()
            yield row | parsed | {
                "feed_url": urls[row["feed_pos"]],
                "collection_date": day,
            }


def entries(folder):
    for snapshot in snapshots(folder):
        fetch_metadata = select_columns(
            snapshot, "snapshot_id", "collected_at", "feed_pos", "feed_url"
        )
        for entry_pos, entry in enumerate(snapshot["entries"]):
            yield fetch_metadata | entry | {"entry_pos": entry_pos}


def parse_feed_timestamp(raw):
    for parse in (
        datetime.fromisoformat,
        lambda text: parsedate_to_datetime(text.replace("KST", "+0900")),
    ):
        try:
            timestamp = parse(raw)
        except ValueError:
            continue
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=SEOUL)
    return None


def build_daily_store(folder):
    """Build the expected daily store rows from the snapshots, in arrival order."""
    keyword_list, store = keywords(folder), {}
    sort_keys = ("collected_at", "feed_pos", "entry_pos", "snapshot_id")
    for entry in sorted(
        entries(folder), key=lambda entry: [entry[name] for name in sort_keys]
    ):
        title = clean_text(entry["title_raw"])
        summary = clean_text(entry["summary_raw"])
        published_at = (
            parse_feed_timestamp(entry["published_raw"]) or entry["collected_at"]
        )
        if entry["collected_at"] - published_at <= timedelta(hours=48) and hits(
            keyword_list, title, summary
        ):
            day = entry["collected_at"].astimezone(SEOUL).date()
            key = {"collection_date": day, "title": title, "link": entry["link"]}
            local_time = published_at.astimezone(SEOUL).replace(microsecond=0)
            time_columns = {
                "published_at": local_time,
                "pub_date": str(local_time.date()),
                "pub_time": str(local_time.time()),
            }
            store.setdefault(
                tuple(key.values()),
                key | time_columns | {"summary": summary, "source": entry["feed_url"]},
            )
    return list(store.values())


def components(edges):
    """Return the connected components as a set of frozensets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def pagerank(nodes, edges):
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores


def greedy_cover(memberships, limit):
    selected, uncovered = [], set(memberships)
    while uncovered and len(selected) < limit:
        gains = Counter(name for name, _ in uncovered)
        best = min(gains, key=lambda name: (-gains[name], name))
        selected.append((best, gains[best]))
        newly_covered = {item for name, item in uncovered if name == best}
        uncovered = {
            (name, item) for name, item in uncovered if item not in newly_covered
        }
    return selected
