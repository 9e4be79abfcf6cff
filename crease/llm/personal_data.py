"""Personal data in whole texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand. Where a
text shows signs of a disguise, transducers rewrite it: look-alike letters become ASCII,
invisible characters go, "(at)" and " dot " become signs, spelled digits become digits. Each
character of the result remembers where it came from, so what is found there maps back to the
source text.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import map_batches

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters and digits of other scripts that look like ASCII ones, and the ASCII ones.
_LOOKALIKES = dict(zip(map(ord, "аеорсхуіјѕԁһԛԝАВЕКМНОРСТХУІЈЅοαρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"), "aeopcxyijsdhqwABEKMHOPCTXYIJSoapvABEZHIKMNOPTYX"))
_LOOKALIKES |= {ord("！") + i: chr(ord("!") + i) for i in range(94)}
_INVISIBLE = "­​‌‍⁠﻿"
_UNUSUAL = re.compile(f"[{''.join(map(chr, _LOOKALIKES))}{_INVISIBLE}]")

_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "|".join(_DIGITS)
#: Fewer spelled digits than this in a row are ordinary prose.
_SPELLED_DIGITS = 7
_SPELLED = rf"\b(?:(?:{_DIGIT})[ ,.-]{{1,2}}){{{_SPELLED_DIGITS - 1},}}(?:{_DIGIT})\b"
_BRACKETED = r"\s?[\[({<]\s?(?:at|dot|@|\.)\s?[\])}>]\s?"
_DISGUISE = re.compile(
    rf"(?P<bracketed>{_BRACKETED})"
    rf"|(?P<at>(?<=[a-z0-9])\sat\s(?=[a-z0-9-]+(?:\sdot\s|\s?[\[({{<]\s?dot)))"
    rf"|(?P<dot>(?<=[a-z0-9])\sdot\s(?=[a-z0-9]))"
    rf"|(?P<digits>{_SPELLED})|(?P<invisible>[{_INVISIBLE}]+)",
    re.IGNORECASE,
)
_BRACKETED_SIGN = re.compile(_BRACKETED.removeprefix(r"\s?").removesuffix(r"\s?"), re.IGNORECASE)
_SPELLED_NUMBER = re.compile(_SPELLED, re.IGNORECASE)
_SPELLED_DIGIT = re.compile(_DIGIT, re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of what stands openly in the text, in order; ends are exclusive."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def reveal(text: str) -> tuple[str, array, array]:
    """The text without disguises, and where each of its characters starts and ends in the source."""
    text = text.translate(_LOOKALIKES)
    parts, starts, ends, done = [], array("q"), array("q"), 0

    def put(part: str, first: range | list[int], last: range | list[int]) -> None:
        parts.append(part)
        starts.extend(first)
        ends.extend(last)

    for match in _DISGUISE.finditer(text):
        a, b = match.span()
        put(text[done:a], range(done, a), range(done + 1, a + 1))
        if match.lastgroup == "digits":
            for word in _SPELLED_DIGIT.finditer(text, a, b):
                put(_DIGITS[word[0].lower()], [word.start()], [word.end()])
        elif match.lastgroup != "invisible":
            put("@" if "at" in match[0].lower() or "@" in match[0] else ".", [a], [b])
        done = b
    put(text[done:], range(done, len(text)), range(done + 1, len(text) + 1))
    return "".join(parts), starts, ends


def _disguised(text: str) -> bool:
    lowered = text.lower()
    return (
        " dot " in lowered
        or bool(_BRACKETED_SIGN.search(text))
        or any(word in lowered for word in _DIGITS) and bool(_SPELLED_NUMBER.search(text))
        or not text.isascii() and bool(_UNUSUAL.search(text))
    )


def hidden_spans(text: str, plain: list[Span]) -> list[Span]:
    """What only the text without disguises shows in full: no open span of its kind covers it."""
    if not _disguised(text):
        return []
    revealed, starts, ends = reveal(text)
    found = [(starts[start], kind, ends[end - 1]) for start, kind, end in plain_spans(revealed)]
    found += [(starts[m.start()], 3, ends[m.end() - 1]) for m in re.finditer(r"(?<![0-9])[0-9]{10,13}(?![0-9])", revealed)
              if _SPELLED_NUMBER.search(text, starts[m.start()], ends[m.end() - 1])]
    of_kind = [[span for span in plain if span[1] == kind] for kind in range(len(KINDS))]

    def stands_openly(span: Span) -> bool:
        before = bisect_right(of_kind[span[1]], span[0], key=lambda x: x[0])
        return before > 0 and of_kind[span[1]][before - 1][2] >= span[2]

    return sorted({span for span in found if not stands_openly(span)})


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    for batch in batches:
        columns: tuple[list, list] = ([], [])
        for value in batch.column(1):
            text = value.as_py() or ""
            plain = plain_spans(text)
            for column, spans in zip(columns, (plain, hidden_spans(text, plain))):
                column.append([dict(zip(("start", "kind", "end"), found)) for found in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column, pa.list_(span)) for column in columns)], ["id", "plain", "hidden"])


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The spans of personal data in each whole text, one row per row of docs.

    Returns (id, plain, hidden): arrays of (start, kind, end) in code points, ends exclusive,
    kind being a position in KINDS. Null and empty texts have none. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    spans = "array<struct<start: long, kind: int, end: long>>"
    return map_batches(docs.select(id_column, text_column), _find, f"id {kind}, plain {spans}, hidden {spans}").withColumnRenamed("id", id_column)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, checksum and spans of the personal data in every document; counts are of what stands openly."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("plain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    everything = F.array_sort(F.concat("plain", "hidden"))
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(span_list(F.col("plain")), 256).alias("base_sha256"), span_list(everything).alias("spans"))
