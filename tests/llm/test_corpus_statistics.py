"""Phrase collocations, fingerprint groups, the filter audit and near duplicates against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash

from snapstar.llm import collocations, filter_audit, near_duplicates, simhash
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"
PROSE = "The old mill by the river, the old mill! of New York City: of New York City"


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, odd white space, capitals, signs and nulls."""
    long = [f"w{i * 7 % 211}" for i in range(400)]
    found = [(n, f"{PROSE} x{n % 3}", "en" if n % 5 else "de", f"s{n % 2}") for n in range(12)]
    found += [(20, " ".join(long), "en", None), (21, " ".join([*long[:200], "changed", *long[201:]]), "en", "s0"), (22, " ".join(long), "en", "s1"), (20, " ".join(long), "en", None)]
    found += [(30, None, None, "s0"), (31, "", "en", "s0"), (32, " \t\r\n\x0b", "en", "s0"), (33, "Ü É é ÉÉ x", None, "s1"), (34, "UPPER CASE $", "en", "s1")]
    found += [(40, "ha " * 5000, "en", "s1"), (41, "x" * 1_500_000 + " y " + "z w " * 300_000, "en", "s1"), (None, "no key", "en", "s0")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'a' as key", "'b' as part", "1 as n", "2 as hash").repartition(3)


def plain_collocations(rows, top, least):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k]: None for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        gone = {q for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if (q := p[i : i + k]) in inner and 100 * a >= 80 * often[q]}
        scored = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase, -a, left, right, total[lang], -score


@pytest.mark.parametrize("top, together", [(2000, 1 << 21), (5, 40)])
def test_collocations(docs, rows, monkeypatch, top, together):
    monkeypatch.setattr(collocations, "TOGETHER", together)
    found = {tuple(r) for r in collocations.collocations(docs, top=top, least=3).collect()}
    assert found == set(plain_collocations(rows, top, 3)) and found
    assert collocations.collocations(docs.where("false")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


def test_fingerprint_groups(docs, rows):
    found = simhash.similar_fingerprints(docs).collect()
    prints = {(r[0], r[1]): plain_fingerprint(r[1]) for r in rows}
    assert sorted((str(r.doc_id), r.fingerprint) for r in found) == sorted((str(r[0]), f"{prints[r[0], r[1]]:016x}") for r in rows)
    parts = {r.doc_id: r.component_id for r in found}
    assert parts[30] == parts[31] == parts[32] == 30 and parts[20] == parts[21] == parts[22] == 20 and parts[34] == 34
    assert simhash.similar_fingerprints(docs.where("false")).count() == 0


@pytest.mark.parametrize("together, pairs", [(1 << 17, 1 << 18), (40, 16)])
def test_tries_find_every_near_pair(spark, monkeypatch, together, pairs):
    monkeypatch.setattr(simhash, "MOST_TOGETHER", together)
    monkeypatch.setattr(simhash, "MOST_PAIRS", pairs)
    draw, values = np.random.default_rng(3), set()
    for _ in range(20):  # families whose members differ from each other in one to seven bits
        family = [int(draw.integers(0, 2**63)) * 2 + 1]
        for _ in range(25):
            family.append(family[draw.integers(len(family))] ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 8), replace=False)))
        values.update(family)
    values = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    group = np.arange(len(values))
    while (group != (least := np.where(near, group, len(group)).min(axis=1))).any():
        group = least
    table = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "id long, fingerprint long")
    reached = {r.id: r.component for r in near_duplicates.components(simhash.fingerprint_links(table)).collect()}
    assert [reached.get(i, i) for i in range(len(values))] == group.tolist()


@pytest.mark.parametrize("together", [256, 2])
def test_filter_audit(spark, docs, rows, monkeypatch, together):
    monkeypatch.setattr(filter_audit, "COPIES_TOGETHER", together)
    labels = [(20, 1, 0), (22, 1, 1), (31, 0, 1), (34, None, 1), (99, 1, 1)]
    known = {k: (q == 1, t == 1) for k, q, t in labels}
    first, combined = {}, Counter()
    for key, text, *_ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    for key, text, _, part in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text))
        fails += "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * (key is not None and first[text] < key)
        combined[part or "", fails, *known.get(key, (False, False))] += 1
    wanted, in_all = {}, Counter()
    for part in {c[0] for c in combined}:
        for order in map("".join, permutations("ABCDE")):
            for i, own in enumerate(order):
                counts = [0] * 6
                for (where, fails, good, toxic), n in combined.items():
                    if where == part:
                        before, failed = bool(set(order[:i]) & set(fails)), own in fails
                        removed = n * (failed and not before)
                        here = (n * (not before and not failed), removed, n * (failed and before), n * (fails == own), removed * good, removed * toxic)
                        counts = [a + b for a, b in zip(counts, here, strict=True)]
                wanted[part, order, i + 1] = counts
                in_all[part, own] += counts[1]
    found = filter_audit.filter_audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: [*tuple(r)[3:]] for r in found} == {k: [*v, in_all[k[0], k[1][k[2] - 1]]] for k, v in wanted.items()}
    assert filter_audit.filter_audit(docs.where("false"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in table.collect()}
    sets, holders, common = {}, defaultdict(list), Counter()
    for key, text in sorted(texts.items()):
        words = WORD.findall(lower(text))
        sets[key] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        for shingle in sets[key]:
            common.update((other, key) for other in holders[shingle])
            holders[shingle].append(key)
    group = {key: key for key in texts}
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = near_duplicates.near_duplicates(table).collect()
    assert {r.doc_id: r.component_id for r in found} == group and links


def test_documents_meet_in_one_of_their_buckets(spark):
    both, other = [3, 5], [5]
    members = spark.createDataFrame([(3, 1, 1, both), (5, 1, 1, both), (3, 2, 2, both), (5, 2, 2, both), (5, 4, 4, other), (3, 6, 1, [3])], "band long, id long, component long, bands array<long>")
    centres = members.where("id = 1").selectExpr("band", "component as centre_component", "bands as centre_bands")
    met = near_duplicates.meetings(members, centres).select("band", "id").collect()
    assert sorted(map(tuple, met)) == [(3, 2), (5, 4)]
