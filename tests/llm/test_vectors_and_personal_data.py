"""Vector codes, hard negatives and personal data on small made-up rows, against
brute force, and on odd rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitflow.llm import hard_negatives, personal_data, spans, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, rank int"


def vectors(spark, rows):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, v, label, "c", 1) for i, v, label in rows], VECTORS)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 10))
    made = [(i, (centres[i % 6] + draw.normal(size=10) / 3).astype("float32").tolist(), i % 4) for i in range(700)]
    nan, inf = float("nan"), float("inf")
    return made + [(900, None, 1), (901, [nan] * 10, 1), (902, [inf, 1.0], 2), (903, [None, 1.0], 2), (904, [0.0] * 10, 0),
                   (905, [1.0, 2.0], 1), (906, [], 3), (907, made[5][1], None), (908, made[5][1], 1), (909, made[5][1], 1)]


def padded(rows, width, scale):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    matrix = np.zeros((len(kept), width), np.int64)
    for i, r in enumerate(kept):
        matrix[i, :len(r[1])] = np.floor(np.array(r[1], float) * scale)
    return kept, matrix


def test_codes_equal_plain_k_means(spark, rows):
    coded, books = vector_codes.vector_codes(vectors(spark, rows).repartition(5), parts=4, entries=16, rounds=6)
    kept, matrix = padded(rows, 12, 4096)
    want, error = [], np.zeros(len(kept), int)
    for part, book in zip(np.split(matrix, 4, axis=1), books):
        entries = part[:16].copy()
        apart = lambda: np.square(part[:, None] - entries).sum(axis=2)
        for _ in range(6):
            nearest = apart().argmin(axis=1)
            for e in np.unique(nearest):
                entries[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        assert (entries == book).all()
        want.append(apart().argmin(axis=1))
        error += apart().min(axis=1)
    got = {r.vec_id: (list(r.code), r.error, r.label) for r in coded.collect()}
    assert got == {r[0]: ([int(w[i]) for w in want], error[i], r[2]) for i, r in enumerate(kept)}


def test_blocks_rule_out_no_nearest_entry():
    draw = np.random.default_rng(4)
    values = np.concatenate((draw.normal(size=(500, 3)), draw.normal(size=(500, 3)) / 50 + 3)) * 1000
    blocks = vector_codes.to_blocks(values.astype(np.int64))
    assert sorted(blocks.order) == list(range(1000))
    entries = blocks.values[::60].astype(np.int64)
    listed = vector_codes.shortlists(blocks, entries)
    assert listed.mean() < 0.6
    plain = np.square(blocks.values[:, None] - entries).sum(axis=2)
    chosen, distance = vector_codes.nearest_entries(blocks, entries, listed)
    assert (chosen == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


@pytest.mark.parametrize("largest", [1, 150, 40_000, 1 << 24])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(5)
    one, two = (draw.integers(-largest, largest + 1, (n, 70)) for n in (4, 9))
    fields = hard_negatives.fields_for(70, largest)
    assert (hard_negatives.products(one, hard_negatives.pack(two, fields), fields)[:, :9] == one @ two.T).all()


@pytest.mark.parametrize("stripe", [200, 1 << 20])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, stripe):
    monkeypatch.setattr(hard_negatives, "STRIPE_ROWS", stripe)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    table = vectors(spark, rows + rows[:3]).repartition(3)
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 9 = 0"), positives=4, negatives=6).collect()
    kept, matrix = padded([r for r in rows if r[2] is not None], 10, 256)
    ids, labels, want = np.array([r[0] for r in kept]), np.array([r[2] for r in kept]), set()
    for a in np.flatnonzero(ids % 9 == 0):
        score = matrix @ matrix[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:4]:
            band = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(band[:6])}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_empty_vector_tables(spark):
    none = vectors(spark, [])
    assert vector_codes.vector_codes(none)[0].count() == 0
    assert hard_negatives.hard_negatives(none, none).count() == 0


# Made-up addresses and numbers.
TEXTS = ["a.b@c.d.e._x@y.z +1 (2) 3 4.5-6 7 8 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.0255", "4111 1111 1111 1111 4111-1111-1111-1111",
         "card 4111111111111111, 4111 1111 1111 1112", "a@b", "é x@y.é @@@ a@b.c@d.e", "+1 234 567 ()) +49 +12345678901234567",
         "x" * 5000, "1 " * 3000, "a@b.c " * 1000, None, "", "\U0001F600 me@x.org"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, TEXTS[0]), (None, TEXTS[2])], "doc_id long, text string")
    rows = personal_data.personal_data(docs.withColumn("spans", F.lit(1))).select("doc_id", "text", "spans").collect()
    assert len(rows) == len(TEXTS) + 2
    for _, text, found in rows:
        assert [tuple(s) for s in found] == [(kind, m.start(), m.end()) for kind, p in PATTERNS.items()
                                             for m in re.finditer(p, text or "") if valid(kind, m.group())]


def test_words_that_reveal_an_address_are_found_elsewhere(spark):
    # Made-up texts: one name stands beside one address in unlike texts; another address comes in copies of one text.
    filler = lambda i, n: " ".join(f"w{chr(97 + (i * k) % 23)}{chr(97 + (i + k * k) % 19)}x" for k in range(n))
    rows = [(i, filler(i, 30) + (" Zorblax zq@mail.org " if i % 40 == 0 else " plain ") + filler(i + 7, 30)) for i in range(600)]
    rows += [(700, "here zorblax alone"), (701, None), *((800 + i, "copied wombat text near ww@mail.org and so on") for i in range(50))]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = dict(found.select("doc_id", personal_data.sanitised(F.col("text"), F.col("spans"))).collect())
    assert texts[700] == "here  alone" and texts[701] is None
    assert texts[0] == rows[0][1].replace("Zorblax", "").replace("zq@mail.org", "[email]")
    assert texts[800] == "copied wombat text near [email] and so on" and texts[1] == rows[1][1]


def test_positions_of_many_matches(spark):
    text = "".join("é" * (i % 5) + "ab" * (i % 3 + 1) for i in range(3000))
    row = spark.createDataFrame([(text,)], "t string").select(spans.match_spans(F.col("t"), F.lit("(?:ab)+"), 2)).first()[0]
    assert [(m.start, m.end) for m in row] == [m.span() for m in re.finditer("(?:ab)+", text)]
    assert row[1].before == "é" and row[3].after == "éé"
