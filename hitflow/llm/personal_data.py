"""Personal data in texts, and words that give it away.

Addresses and numbers of persons are found by pattern. They are the protected
entities. A word that stands near an entity may reveal it even where the entity
itself is gone: a name beside an e-mail address, say. How much it reveals is
estimated from the corpus. The pointwise mutual information of word and entity,
divided by the entity's own information, is 1 where the word occurs in no text
without the entity, and about 0 where they meet by chance. Words above a threshold
are generalised, those above a higher one removed, wherever they occur.

Copies of a text are no evidence: a word counts only where it meets the entity in
texts that differ, told apart by their smallest word shingle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.id_filter import rows_of_ids, split_by_ids
from hitflow.llm.spans import match_spans, named
from hitflow.session import materialize


class Kind(NamedTuple):
    """Leftmost matches that do not overlap and for which ``valid`` holds. Texts
    that don't match ``sign`` hold none."""
    name: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A match begins where a run of its first characters begins, or at the end of the
# match before. Saying so keeps long runs from being tried at every character.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda value: F.lit(True)),
    Kind("ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15}", r"[0-9](?:[\x20-]?+[0-9])++",
         lambda value: named(_digits(value), lambda d: F.length(d).between(16, 19) & passes_luhn(d))),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(8, 15)),
)
GENERALISED, REMOVED = "term", "telling_term"

SPANS = "array<struct<kind:string,start:int,end:int>>"
AROUND = 80
WORD = r"(?<![\p{L}\p{N}])\p{L}{3,}(?![\p{L}\p{N}])"
# A word must meet the entity in so many times the texts that are alike.
LEAST_CONTEXTS = 3


def _found(text: Column, kind: Kind, around: int = 0) -> Column:
    matches = F.filter(match_spans(text, F.lit(kind.pattern), around), lambda m: kind.valid(m["value"]))
    return F.when(text.rlike(kind.sign), matches)


def _spans(matches: Column, kind: str) -> Column:
    spans = F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))
    return F.coalesce(spans.cast(SPANS), F.array().cast(SPANS))


def entity_spans(text: Column) -> Column:
    """Spans of all kinds (kind, start, end): by kind, then by start; positions
    count characters from 0, ends are exclusive. None for a null text."""
    return F.concat(*[_spans(_found(text, k), k.name) for k in KINDS])


def _content(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _least_shingle(text: Column) -> Column:
    """The smallest hash of a text's three-word shingles, which near copies share."""
    shingle = lambda words, i: F.xxhash64(words[i], F.get(words, i + 1), F.get(words, i + 2))
    return named(F.split(text, r"\s+"), lambda words: F.array_min(F.transform(words, lambda w, i: shingle(words, i))))


def _meetings(texts: DataFrame) -> DataFrame:
    """(entity, term, texts): in how many texts a word stands near an entity. The
    empty term stands for the entity alone. Other terms need unlike texts."""
    def near(kind: Kind) -> Column:
        words = lambda m: F.regexp_extract_all(F.lower(F.concat(m["before"], F.lit(" "), m["after"])), F.lit(WORD), F.lit(0))
        value = lambda m: F.lower(m["value"]) if kind.name in ("email", "ip") else _digits(m["value"])
        entity = lambda m: F.concat(F.xxhash64(F.lit(kind.name), value(m)).cast("string"), F.lit(" "))
        return F.flatten(F.transform(_found(F.col("text"), kind, AROUND), lambda m: named(entity(m), lambda e: F.transform(
            F.concat(F.array(F.lit("")), words(m)), lambda w: F.concat(e, w)))))

    pairs = F.array_distinct(F.concat(*[F.coalesce(near(k), F.array().cast("array<string>")) for k in KINDS]))
    signs = "|".join(k.sign for k in KINDS)
    met = (texts.where(F.col("text").rlike(signs)).select(_least_shingle(F.col("text")).alias("like"), F.explode(pairs).alias("p"))
           .groupBy("p", "like").agg(F.count(F.lit(1)).alias("texts"))
           .groupBy("p").agg(F.sum("texts").alias("texts"), F.max("texts").alias("alike")))
    pair = F.split("p", " ")
    return met.select(pair[0].alias("entity"), pair[1].alias("term"), "texts", "alike").where(
        (F.col("term") == "") | (F.col("texts") >= LEAST_CONTEXTS * F.col("alike"))).drop("alike")


def revealing_terms(texts: DataFrame, generalise: float = 0.8, remove: float = 0.95) -> DataFrame | None:
    """(content_id, terms): the texts that hold revealing words, by the SHA-256 of
    the text, and these words with their kind. None if no word reveals anything.

    A word's disclosure is its mutual information with the entity that it reveals
    most, as a share of the entity's own information; all texts count.
    """
    texts = texts.where(F.col("text").isNotNull()).select("text")
    met = materialize(_meetings(texts))
    entities = met.where("term = ''").select("entity", F.col("texts").alias("entity_texts"))
    met = met.where("term <> ''")
    if met.isEmpty():
        return None
    words = texts.select(_content(F.col("text")).alias("content_id"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    terms = materialize(met.select("term").distinct())
    held = materialize(rows_of_ids(words, "term", terms).join(terms, "term", "left_semi"))
    everything = texts.count()
    own = F.log2(F.lit(everything) / F.col("entity_texts"))
    shared = F.log2(F.col("texts") * F.lit(everything) / (F.col("entity_texts") * F.col("term_texts")))
    disclosure = (met.join(held.groupBy("term").agg(F.count(F.lit(1)).alias("term_texts")), "term").join(entities, "entity")
                  .groupBy("term").agg(F.max(F.when(own > 0, shared / own)).alias("disclosure")))
    kind = F.when(F.col("disclosure") >= remove, REMOVED).otherwise(GENERALISED)
    revealing = disclosure.where(F.col("disclosure") >= generalise).select("term", kind.alias("kind"))
    return materialize(held.join(revealing, "term").groupBy("content_id").agg(
        F.array_sort(F.collect_set(F.struct("kind", "term"))).alias("terms")))


def _term_spans(text: Column, terms: Column, kind: str) -> Column:
    """Where a text holds its revealing words of one kind."""
    words = F.transform(F.filter(terms, lambda t: t["kind"] == kind), lambda t: t["term"])
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return _spans(F.when(F.size(words) > 0, match_spans(text, pattern)), kind)


def personal_data(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """``docs`` with the column ``spans``: entities by kind and start, then words to
    generalise (kind ``term``), then words to remove (``telling_term``).

    A null or empty text has no spans. Rows are kept as they are, repeated ones too;
    a column named spans is replaced.
    """
    columns = [c for c in docs.columns if c != "spans"]
    terms = revealing_terms(docs, generalise, remove)
    plain = lambda rows: rows.select(*columns, entity_spans(F.col("text")).alias("spans"))
    if terms is None:
        return plain(docs)
    rows = docs.select(F.struct(*columns).alias("_doc"), _content(F.coalesce("text", F.lit(""))).alias("_content"))
    asked, others = split_by_ids(rows, "_content", terms.select("content_id"))
    asked = asked.join(terms, F.col("_content") == F.col("content_id"), "left")
    text = F.col("_doc.text")
    more = [_term_spans(text, F.col("terms"), kind) for kind in (GENERALISED, REMOVED)]
    return asked.select("_doc.*", F.concat(entity_spans(text), *more).alias("spans")).union(plain(others.select("_doc.*")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with entities and revealing words replaced by their kind in square
    brackets, and with telling words removed. Of overlapping spans the first counts
    for all."""
    def cut(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == REMOVED, "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(state["parts"], F.array(before, label))).otherwise(state["parts"]).alias("parts"))

    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(ordered, start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
