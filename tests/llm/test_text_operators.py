"""Text operators on small tables with odd rows, against the libraries and brute force."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import fingerprints, language, near_copies, packing, quality, sentence_pieces, sharding, token_counts
from shopflow.llm.byte_pairs import vocabulary
from shopflow.llm.columnar import plain_words

# Made-up texts: blanks of all kinds, special strings, letters outside the vocabularies.
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "don't we've they'll 'r 're", "x<|endoftext|>y  z", "▁ a▁b", "<s> <0x0A>",
       "日本語 テキスト 𝒳 é ﬁ", "a\x85b \x1c c", "-" * 200, "tab\tand\r\n\r\nline", "the same text", "the same text", "word " * 700]
COLUMNS = "doc_id long, text string, score string, label int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", None) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1]], COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(file("byte_bpe_50k.json"))


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_token_counts_match_the_library(docs, none, library):
    for row in token_counts.token_counts(docs, file("byte_bpe_50k.json"), 20).collect():
        text = ODD[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(ids(library, text)))
        assert row["over_limit"] == (row["n_tokens"] > 20)
        if "<|" not in text:
            assert row["fitting_chars"] == max(k for k in range(min(len(text), 300) + 1) if len(ids(library, text[:k])) <= 20)
    assert token_counts.token_counts(none, file("byte_bpe_50k.json")).count() == 0


def test_every_prefix_has_its_count(library):
    with open(file("byte_bpe_50k.json"), encoding="utf-8") as definition:
        counter = token_counts.PrefixCounter(vocabulary(definition.read()))
    for text in (t for t in ODD if t and "<|" not in t):
        text = text[:120]
        assert counter.prefixes(text).tolist() == [len(ids(library, text[:k])) for k in range(len(text) + 1)]


def test_sentence_pieces_match_the_library(docs, none):
    import sentencepiece

    theirs = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    for row in sentence_pieces.encoded_and_decoded(docs, file("piece_bpe_32k.model")).collect():
        own = theirs.encode(ODD[row["doc_id"]] or "")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(own), digest(",".join(map(str, own))), digest(theirs.decode(own)))
        assert row["matches_library"]
    assert sentence_pieces.encoded_and_decoded(none, file("piece_bpe_32k.model")).count() == 0


def test_packing_keeps_every_token(docs, none, library):
    rows = packing.packed(docs, file("byte_bpe_50k.json"), 64, 0).collect()
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        documents.setdefault(row["doc_id"], set()).add((row["start"], row["length"], row["ids_crc32"], row["piece"]))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    for doc, pieces in documents.items():
        own = np.array([*ids(library, ODD[doc]), 0], "<u4")
        cuts = [0, *range(len(own) % 64 or 64, len(own) + 1, 64)]
        assert pieces == {(a, b - a, zlib.crc32(own[a:b].tobytes()), n) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert len(documents) == len(ODD)
    assert packing.packed(none, file("byte_bpe_50k.json"), 64, 0).count() == 0


def test_evolved_packing_is_no_worse_than_best_fit():
    sizes = np.sort(np.random.default_rng(3).integers(400, 1100, 600))[::-1]
    plain = packing.best_fit(sizes, np.arange(600), np.full(600, -1), 2048)
    best = packing._epoch(sizes, [], 2048, packing.Evolution(), [1])[0]
    assert np.bincount(best, sizes).max() <= 2048
    assert len(set(best.tolist())) <= len(set(plain.tolist()))


@pytest.mark.parametrize("seed", range(3))
def test_shards_have_the_least_capacity(spark, monkeypatch, seed):
    monkeypatch.setattr(sharding, "BUCKETS", 16)
    random.seed(seed)
    rows = [(random.getrandbits(63), random.choice([1, 9, 100, 1000 if seed else 7])) for _ in range(200)]
    rows += rows[:1] * 80 * seed
    cuts = sharding.minimax_cuts(spark.createDataFrame(rows, "key long, size long"), 5)
    sizes, groups = [0] * 5, {}
    for key, size in rows:
        sizes[sum(key >= c for c in cuts)] += size
        groups[key] = groups.get(key, 0) + size

    def enough(capacity):
        shards, filled = 1, 0
        for _, size in sorted(groups.items()):
            shards, filled = (shards + 1, size) if filled + size > capacity else (shards, filled + size)
        return shards <= 5

    assert max(sizes) == next(c for c in range(max(groups.values()), sum(groups.values()) + 1) if enough(c))


def test_shards_number_every_row(docs, none):
    rows = sharding.shards(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == [*range(len(ODD)), len(ODD) - 1]
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert len({r["shard"] for r in rows if ODD[r["doc_id"]] == "the same text"}) == 1
    assert sharding.shards(none, 4).count() == 0


def test_fingerprints_estimate_containment():
    random.seed(5)
    words = [f"w{random.randrange(5000)}" for _ in range(4000)]
    whole, part, other = " ".join(words), " ".join(words[1000:2000]), " ".join(reversed(words))
    a, b, c = fingerprints.sketches(pa.array([whole, part, other]))
    assert fingerprints.containment(a, b) > 0.95 and fingerprints.containment(a, c) < 0.05
    assert fingerprints.merged([fingerprints.written(a), fingerprints.written(b)]) == fingerprints.written(np.union1d(a, b))
    empty, none, marks, short = fingerprints.sketches(pa.array(["", None, "?!", "one two"]))
    assert (empty == none).all() and (empty != marks).all() and len(short) == 1


def test_alignment_agrees_with_longest_common_subsequence():
    random.seed(2)
    for _ in range(300):
        a = [random.randrange(6) for _ in range(random.randrange(1, 25))]
        b = [x if random.random() < 0.85 else random.randrange(6) for x in a if random.random() < 0.95]
        row = [0] * (len(b) + 1)
        for x in a:
            row, before = [0], row
            for j, y in enumerate(b):
                row.append(before[j] + 1 if x == y else max(row[j], before[j + 1]))
        assert near_copies.alike(np.array(a), np.array(b, int), 0.8) == (2 * row[-1] >= 0.8 * (len(a) + len(b)) - 1e-9)


def test_near_copies_form_groups(spark, none):
    random.seed(4)
    text = lambda n: [f"w{random.randrange(9000)}" for _ in range(n)]
    base, passage = text(200), text(60)
    rows = [(k, " ".join(w if random.random() > 0.02 * (k > 0) else "new" for w in base)) for k in range(30)]
    rows += [(100 + k, " ".join(passage + text(150))) for k in range(20)]
    rows += [(200, "same"), (201, "same"), (201, "same"), (202, None), (203, ""), (204, "?"), (None, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_copies.groups(docs).collect()}
    assert {found[k] for k in range(30)} == {0}
    assert all(found[k] == k for k in range(100, 120))
    assert (found[200], found[201], found[202], found[203], found[204], found[None]) == (200, 200, 202, 202, 204, 200)
    kept = sorted(r["doc_id"] for r in near_copies.one_of_each(docs).collect())
    assert kept == [0, *range(100, 120), 200, 202, 204]
    assert near_copies.groups(none).count() == 0 and near_copies.one_of_each(none).columns == none.columns


def test_texts_without_near_copies_are_not_shuffled(spark):
    random.seed(12)
    docs = spark.createDataFrame([(k, " ".join(f"{random.getrandbits(40):x}" for _ in range(4000))) for k in range(300)], "doc_id long, text string").localCheckpoint()
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {f.getName(): f.length() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_")}

    before = shuffled()
    assert near_copies.one_of_each(docs).selectExpr("sum(length(text))").first()[0] > 12_000_000
    assert sum(size for name, size in shuffled().items() if name not in before) < 6_000_000


def test_long_batches_take_little_memory():
    random.seed(13)
    texts = [" ".join(f"w{random.randrange(9000)}" for _ in range(5000)) for _ in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    assert sum(part.num_rows for part in near_copies._sketched(iter([batch]))) == 300
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000


def test_near_copies_are_found_beside_texts_that_quote_them(spark):
    random.seed(7)
    text = lambda n: [f"w{random.randrange(9000)}" for _ in range(n)]
    rows, copies = [], range(0, 16, 2)
    for k in copies:
        passage = text(60)
        rows += [(k, " ".join(["new", *passage[1:]])), (k + 1, " ".join([*passage[:-1], "new"]))]
        rows += [(1000 * (k + 1) + n, " ".join(passage + text(60))) for n in range(300)]
    found = {r["doc_id"]: r["group_id"] for r in near_copies.groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k] == found[k + 1] == k for k in copies)
    assert all(found[k] == k for k in found if k >= 1000)


def test_links_count_every_text_of_a_group(spark):
    words = [f"w{k}" for k in range(100)]
    docs = spark.createDataFrame([(k, " ".join([*words, f"end{k}"])) for k in range(3)], "doc_id long, text string")
    assert [r["links"] for r in near_copies.groups(docs).collect()] == [2, 2, 2]


def test_sketches_meet_at_the_stated_likeness():
    random.seed(9)
    texts = [[f"w{random.randrange(9000)}" for _ in range(300)] for _ in range(300)]
    edited = [["new" if k in changed else w for k, w in enumerate(t)] for t in texts for changed in [set(random.sample(range(300), 60))]]
    words = plain_words(pa.array([" ".join(t) for t in texts + edited]))
    own = [words.codes[a:b] for a, b in zip(words.starts, words.starts[1:])]
    sketches = near_copies.order_sketches(words)
    pairs = [k for k in range(300) if near_copies.alike(own[k], own[300 + k])]
    assert len(pairs) == 300
    assert np.mean([(sketches[k] == sketches[300 + k]).any() for k in pairs]) >= 0.98


def test_linked_texts_are_not_compared_again(spark, monkeypatch):
    random.seed(14)
    base, compared, verified = [f"w{random.randrange(9000)}" for _ in range(200)], [], near_copies._verified
    docs = spark.createDataFrame([(k, " ".join(w if random.random() > 0.02 else "new" for w in base)) for k in range(40)], "doc_id long, text string")
    monkeypatch.setattr(near_copies, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    assert {r["links"] for r in near_copies.groups(docs).collect()} == {39}
    assert sum(compared) == 39


def test_chains_of_links_share_a_label(spark):
    key = lambda k: bytes([k * 37 % 251])
    links = spark.createDataFrame([(key(k), key(k + 1)) for k in range(60) if k != 30], "one binary, other binary")
    labels = {bytes(r["text_key"]): bytes(r["label"]) for r in near_copies.components(links).collect()}
    assert len({labels[key(k)] for k in range(31)}) == 1 == len({labels[key(k)] for k in range(31, 61)})
    assert labels[key(0)] != labels[key(60)]


# Made-up languages: words of different syllables.
SYLLABLES = {"xa": ["ka", "lo", "mi", "ren"], "xb": ["zu", "tch", "öp", "ist"]}


def sentence(lang, n=40):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_are_told_apart_and_noise_is_rejected(spark, none):
    random.seed(6)
    train = spark.createDataFrame([(k, sentence(lang), lang) for k in range(40) for lang in SYLLABLES] + [(1, None, "xa"), (2, "no language", None)],
                                  "doc_id long, text string, lang string")
    found = language.trained(train)
    tests = [(1, sentence("xa")), (2, sentence("xb")), (3, None), (4, "123 !"), (5, "qwx vjj ghq wvx " * 20)]
    rows = {r["doc_id"]: r for r in language.identified(spark.createDataFrame(tests, "doc_id long, text string"), found).collect()}
    assert [rows[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["xa", "xb", "und", "und"]
    assert [rows[k]["accepted"] for k in (1, 2, 3, 4, 5)] == [True, True, False, False, False]
    assert language.identified(none, found).count() == 0
    nothing = language.trained(none.selectExpr("doc_id", "text", "'x' AS lang"))
    assert {r["lang_pred"] for r in language.identified(train, nothing).collect()} == {"und"}


def test_rare_languages_reject_noise_too(spark):
    random.seed(10)
    rare = [f"r{k}" for k in range(6)]
    rows = [(k, sentence("xa"), "xa") for k in range(600)] + [(1000 + k, sentence("xb"), lang) for k, lang in enumerate(rare * 2)]
    found = language.trained(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert found.languages == [*rare, "xa"] and np.isfinite(found.limits).all()


def test_every_text_counts_for_what_is_usual(spark):
    random.seed(12)
    # A few long texts among many short ones weigh more than all others together.
    texts = ["".join(random.choices("abcdefghij", k=6)) for _ in range(12_000)] + [sentence("xa", 2_000) for _ in range(12)]
    found = language.trained(spark.createDataFrame([(k, text, "xa") for k, text in enumerate(texts)], "doc_id long, text string, lang string"))
    bits, letters = found.entropies(pa.array(texts))
    usual = np.average(bits[:, 0], weights=letters)
    judged = (bits[:, 0] * letters + usual * language.PRIOR_LETTERS) / (letters + language.PRIOR_LETTERS)
    assert abs(found.usual[0] - usual) < 1e-3
    assert abs(found.limits[0] - 1 - np.quantile(judged, 0.999)) < 2e-3


def test_letter_probabilities_add_up():
    letters, starts = language.grams(plain_words(pa.array(["banana bandana cabana"])).distinct)
    model = language.LetterModel(*np.unique(letters, axis=0, return_counts=True))
    every = np.stack([np.r_[np.array([10, 10, 98, 97], np.uint32), np.uint32(c)] for c in range(language._LETTERS)])
    assert abs(model.probabilities(every).sum() - 1) < 1e-3


def test_quality_is_learned_from_labels(spark, none):
    random.seed(8)
    good = lambda: sentence("xa", 30).capitalize() + "."
    poor = lambda: " ".join(w + random.choice(["###", "%%%"]) for w in sentence("xa", 30).split())
    docs = spark.createDataFrame([(k, good() if k % 3 else poor()) for k in range(240)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(120)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.trained(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.scored(docs, model).collect()}
    assert all((scores[k] >= 0.3) == (k % 3 > 0) for k in range(120, 240))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert quality.good_only(docs, model).columns == docs.columns
    assert quality.scored(none, quality.trained(none, labels)).count() == 0
