"""Each text operator against a brute-force version, on small made-up rows that include odd ones."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import bpe, exact_dedup, near_dedup, packing, quality, toxicity
from reelhouse.llm.jobs import word_tokenizer
from reelhouse.llm.membership import split_by_membership
from tests.conftest import landing_folder

SCHEMA = "doc_id long, text string, kept string, id string, rows long"


def documents(spark, texts):
    # Made-up texts, with columns whose names clash with those the operators use inside.
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(1, 9))) for _ in range(400)]
    made = [" ".join(pick.choices(words, k=pick.choice([3, 40, 200]))) for _ in range(60)]
    long = " ".join(pick.choices(words, k=20_000))
    near = made[1].split() if len(made[1]) > 300 else long.split()[:200]
    edited = [" ".join([*near[:i], "changed", *near[i + 1 :]]) for i in (20, 21, 90)]
    odd = [None, "", " \n\t", "a", "a b", "A  B", long, long + " ", " ".join(near), *edited, "Ça <|endoftext|>x 123 !?", "ΑΣ é é"]
    return [(i, t) for i, t in enumerate(made + odd + made[:20] + [t and t.upper() for t in made[:5]])] + [(3, made[3]), (None, made[4]), (None, None)]


def test_tokens_match_the_library(spark, texts):
    library = Tokenizer.from_file(word_tokenizer())
    found = bpe.round_trip(documents(spark, texts), word_tokenizer()).collect()
    wanted = []
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(t.to_bytes(4, "little") for t in ids)
        wanted.append((i, len(ids), sha256(packed).hexdigest(), sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_packed_sequences_hold_every_token_once(spark, texts):
    library = Tokenizer.from_file(word_tokenizer())
    unique = [(i, t) for i, t in dict(texts).items()]
    pieces = packing.pack(documents(spark, unique), word_tokenizer(), length=64).collect()
    for i, text in unique:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p.piece_ids for p in own) == b"".join(t.to_bytes(4, "little") for t in ids)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n == 64 for s, n in filled.items() if s != max(filled))


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, ((2, 1),)])
def test_exact_duplicates(spark, texts, moduli):
    """Also with a fingerprint so weak that different texts share it."""
    found = exact_dedup.exact_duplicates(documents(spark, texts), moduli=moduli).collect()
    groups = {}
    for i, t in texts:
        groups.setdefault(exact_dedup.normalised(t), []).append((-len(t or ""), i is None, i or 0))
    wanted = []
    for text, rows in groups.items():
        best = min(rows)
        wanted += [(None if none else i, None if best[1] else best[2], len(rows), sha256(text).hexdigest()) for _, none, i in rows]
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found) == sorted(map(str, wanted))
    assert sum(r.kept for r in found) == len(groups)


def test_fingerprints_do_not_depend_on_chunks():
    pieces = [b"", b"\0", b"\0\0", b"x" * 4096, b"x" * 4097, b"\0" + b"x" * 4096]
    assert len(set(zip(exact_dedup.fingerprints(pieces), map(len, pieces), strict=True))) == len(pieces)
    prime, base = exact_dedup.MODULI[0]
    data = bytes(range(256)) * 40
    value = 0
    for b in data:
        value = (value * base + b) % prime
    assert exact_dedup.fingerprints([data])[0][:4] == value.to_bytes(4, "big")


def test_near_duplicates(spark, texts):
    found = near_dedup.near_duplicates(documents(spark, texts), shingle_words=3, percent=85).collect()
    sets = []
    for _, t in texts:
        words = (t or "").lower().split() if (t or "").isascii() else (t or "").split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (i, _), g in zip(texts, group, strict=True):
        smallest[g] = min(smallest.get(g, (True, 0)), (i is None, i or 0))
    wanted = [(i, len(s), None if smallest[g][0] else smallest[g][1]) for (i, _), s, g in zip(texts, sets, group, strict=True)]
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == sorted(map(str, wanted))
    assert sum(r.kept for r in found) == len(smallest)


def test_misspelled_and_quoted_terms():
    # Made-up insults stand in for real ones.
    matcher = toxicity.Matcher(toxicity.Lexicon(terms={"blorkhead": 0.99, "zug": 0.99}, stems={"snarf": 0.99}, exempt=frozenset({"blorkhear"})))
    for text in ("you BLORKHEAD!", "you blorkhed", "you bl0rkhead", "a zug", "snarfling", "“blorkhead” " + "x " * 9):
        assert matcher.score(text) > 0.7, text
    for text in (None, "", "zugs zig", "blorkhear", "unsnarf", 'he said "blorkhead" once'):
        assert matcher.score(text) < 0.7, text
    assert toxicity.learn_lexicon([], []).terms == {}


def test_automaton_and_quotations_decide():
    """Made-up insults, misspelled or quoted: without its automaton the matcher misses some, without its window it blames quotations."""
    terms = {"blorkhead": 0.99, "snarfblaster": 0.99, "zwoggelmeisterlichkeit": 0.99}
    lexicon = toxicity.Lexicon(terms=terms)
    slips = [t[:i] + change + t[i + 1 :] for t in terms for i in (1, 4, len(t) - 2) for change in ("", "x", t[i] * 2)]
    abuse = [f"go away you {slip} and stay there" for slip in slips] + [f'he said "hello there" you {t} and "bye now"' for t in terms]
    fair = [f'she said "{t}" to nobody' for t in terms] + [f"the word “you old {t}!” was quoted" for t in terms] + ["go away and stay there"]
    caught = lambda matcher, texts: sum(matcher.score(t) >= 0.7 for t in texts)
    whole, exact = toxicity.Matcher(lexicon), toxicity.Matcher(lexicon)
    exact.fuzzy = toxicity.FuzzyTrie([])
    assert caught(whole, abuse) == len(abuse) and caught(whole, fair) == 0
    assert caught(exact, abuse) == len(terms)
    assert sum(toxicity.Matcher(lexicon).score(t.replace("said", "").replace("quoted", "").replace("word", "")) >= 0.7 for t in fair) == 2 * len(terms)


@pytest.mark.parametrize(("operator", "label", "least"), [("toxicity", "toxic", 0.95), ("quality", "quality", 0.97)])
def test_held_out_accuracy(spark, operator, label, least):
    read = lambda name: spark.read.parquet(f"{landing_folder('sf0.1')}/{name}.parquet")
    docs, labels = read("documents"), read("labels")
    if operator == "toxicity":
        scored = toxicity.toxicity(docs, toxicity.fitted_lexicon(docs, labels))
    else:
        scored = quality.quality(docs, quality.fitted_model(docs, labels))
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_empty_tables(spark):
    none = documents(spark, [(1, "a")]).where("doc_id < 0")
    assert not exact_dedup.exact_duplicates(none).collect()
    assert not near_dedup.near_duplicates(none).collect()
    assert not packing.pack(none, word_tokenizer()).collect()
    assert not bpe.round_trip(none, word_tokenizer()).collect()
    assert not toxicity.toxicity(none, toxicity.Lexicon()).collect()
    assert not quality.quality(none, quality.fit([], [])).collect()


def test_pipeline_keeps_one_of_repeated_rows(spark):
    docs = documents(spark, [(1, "one two"), (1, "one two"), (2, "onetwo"), (3, "other"), (None, "none")]).select("doc_id", "text")
    left = corpus_pipeline.without_copies(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in left) == ["1", "3", "None"]
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality", "exact dedup", "near dedup", "packing"]
    assert os.path.exists(word_tokenizer())


def test_membership_misses_no_key(spark):
    rows = spark.range(1000).selectExpr("if(id = 7, null, id) AS key", "id AS value")
    inside, outside = split_by_membership(rows, "key", rows.where("value % 50 = 7").select("key"))
    assert {r.value for r in inside.collect()} >= set(range(7, 1000, 50))
    assert inside.count() + outside.count() == 1000
    assert outside.count() > 900
