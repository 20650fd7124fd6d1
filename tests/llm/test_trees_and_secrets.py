"""Manifest, conversation tree, secrets and near copies against plain versions on small made-up rows."""

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np

from shopflow.llm import conversation_tree as tree, manifest, near_copies, secrets


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def way_up(found, at):
    for nodes in found[:-1]:
        first = at // 3 * 3
        yield nodes[first:at], nodes[at + 1:first + 3]
        at //= 3


def test_manifest_equals_plain_tree(spark):
    # Groups of 0 to 100 records, one of them without a name; repeated and null values; every fifth record was changed.
    rows = [(n if n else None, group, None if n % 7 == 0 else f"é{n % 4}", f"now {n}" if n % 5 == 0 else None if n % 7 == 0 else f"é{n % 4}")
            for group, size in (("b", 100), (None, 28), ("é", 1), ("a", 9)) for n in range(size)] + [(3, "a", "é3", "é3")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, text_now string").withColumn("size", manifest.F.lit(1))
    found = manifest.verified(docs, ["doc_id", "text"], {"text": "text_now"}, "source", "doc_id").collect()
    assert len(found) == len(rows)
    leaf = lambda *values: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    groups = defaultdict(list)
    for doc_id, source, text, now in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, text), leaf(doc_id, now), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: levels([r[2] for r in sorted(groups[name])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    expected = []
    for place, name in enumerate(names):
        for at, (_, _, own, folded, doc_id) in enumerate(sorted(groups[name])):
            steps = [*way_up(trees[name], at), *way_up(top, place)]
            unchanged = folded == own
            for before, after in steps:
                folded = digest(*before, folded, *after)
            proof = "".join(d for before, after in steps for d in before + after)
            expected.append((str(name), str(doc_id), own, trees[name][-1][0], top[-1][0], proof, folded, unchanged))
    text = lambda value: bytes(value).hex()
    assert sorted((str(r["source"]), str(r["doc_id"]), text(r["leaf"]), text(r["subroot"]), text(r["root"]), text(r["proof"]), text(r["folded_root"]), r["intact"])
                  for r in found) == sorted(expected)


def test_manifest_of_nothing_and_of_one(spark):
    schema = "doc_id long, source string, text string"
    check = lambda rows: manifest.verified(spark.createDataFrame(rows, schema), ["text"], {}, "source", "doc_id").collect()
    assert check([]) == []
    only = check([(1, None, None)])[0]
    assert only["intact"] and only["root"] == only["leaf"] and bytes(only["proof"]) == b""


def test_openings_equal_plain_trie(spark):
    # Conversations share turns in places; one has 40 turns, two are equal, one has nulls and one a repeated turn.
    talks = {n: [("user" if i % 2 else None, f"t{i % (n % 3 + 2)}é" if i else "hi") for i in range(n % 5 + 1)] for n in range(30)}
    talks[40] = [("user", f"long {i}") for i in range(40)]
    talks[41] = talks[40][:25] + [("user", None)]
    rows = [(c, i or None, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "nobody's")]
    found = tree.openings(tree.turn_ids(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    members = defaultdict(list)
    for c in sorted(talks):
        turns = tuple((role or "", text or "") for role, text in talks[c])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((c, len(turns)))
    inside = lambda node: [n for n in members if n[:len(node)] == node]
    children = lambda node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
    expected = [(m[0][0], len(node), members[node[:-1]][0][0] if node else None, len(m), len(children(node)), sum(not children(n) for n in inside(node)),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in inside(node) if n), digest(",".join(str(c) for c, size in m if size == len(node))))
                for node, m in members.items()]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert tree.openings(tree.turn_ids(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_patterns_keep_places_and_drop_short_values():
    # Made-up credentials.
    text = 'é Token = "abc" api_key:secret1 AKIA' + "A1" * 8 + " x" + "0af" * 8 + " password='" + "q" * 6
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in secrets.spans(text) if s["kind"]]
    assert found == [("assign", "api_key:secret1"), ("access", "AKIA" + "A1" * 8), ("hex", "0af" * 8), ("assign", "password='" + "q" * 6)]


def test_network_recognises_held_out_secrets(spark):
    # Made-up keys among ordinary long words and addresses.
    rng = np.random.default_rng(5)
    word = lambda letters, n: "".join(rng.choice(list(letters), n))
    key = lambda: word("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", rng.integers(20, 40))
    plain = lambda: "-".join("".join(rng.choice(["tion", "be", "er", "land", "ing", "ver"], 3)) for _ in range(2)) + str(rng.integers(10))
    examples = [('token = "', key(), '" ok') if n % 2 else ("and the ", plain(), " of") for n in range(800)]
    truth = np.arange(800) % 2
    net = secrets.fitted(examples[:600], truth[:600])
    right = (net.scores(examples[600:]) >= net.threshold) == (truth[600:] == 1)
    assert right.mean() > 0.95
    blob = ("", "x" * 600_000 + key(), "")
    assert 0 <= net.scores([blob, examples[1]])[0] <= 1
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "see " + key()), (None, "a" * 100_000)], "doc_id long, text string")
    spans = [(r["doc_id"], [s["kind"] for s in r["spans"]]) for r in secrets.judged(secrets.findings(docs), net).collect()]
    assert (1, []) in spans and (2, []) in spans and (2, [secrets.LEARNED]) in spans and len(spans) == 4
    assert secrets.secrets(docs).count() == 4


def test_network_judges_what_patterns_find(spark):
    # Made-up credentials among ordinary long words.
    rng = np.random.default_rng(8)
    key = lambda: "".join(rng.choice(list("0123456789abcdefXYZKLM"), 30))
    examples = [('token = "', key(), '" ok') if n % 2 else ("and the ", "international-" + "er" * rng.integers(1, 9), " of") for n in range(400)]
    net = secrets.fitted(examples, np.arange(400) % 2)
    docs = spark.createDataFrame([(1, f'token = "{key()}" ok'), (2, "password: international-erererer of")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in secrets.judged(secrets.findings(docs), net).collect()}
    assert [[(s["kind"], s["confirmed"]) for s in found[k]] for k in (1, 2)] == [[("assign", True)], [("assign", False)]]
    assert found[2][0]["score"] < net.threshold <= found[1][0]["score"] < 1
    unjudged = secrets.judged(secrets.findings(docs), None).collect()
    assert [[(s["kind"], s["score"], s["confirmed"]) for s in r["spans"]] for r in unjudged] == [[("assign", None, None)]] * 2


def test_near_copies_equal_all_pairs(spark):
    # Texts of random words: edited copies, and unrelated texts that all quote one passage.
    rng = np.random.default_rng(3)
    words = lambda n: rng.integers(0, 5000, n).tolist()
    passage, texts = words(60), []
    for _ in range(12):
        base = words(120)
        texts += [[w if rng.random() > 0.03 else 9999 for w in base] for _ in range(4)]
    texts += [words(50) + passage + words(50) for _ in range(40)]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if near_copies.alike(np.array(texts[a]), np.array(texts[b])):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(n, " ".join(f"w{w}" for w in text)) for n, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_copies.groups(docs).collect()}
    assert [found[n] for n in range(len(texts))] == group and len(set(group)) == 52


def test_alignment_equals_longest_common_sequence():
    rng = np.random.default_rng(4)
    for _ in range(300):
        one = rng.integers(0, 9, rng.integers(0, 30)).tolist()
        other = [w for w in one if rng.random() > 0.1] + rng.integers(0, 9, rng.integers(0, 4)).tolist()
        row = [0] * (len(other) + 1)
        for word in one:
            before = 0
            for j, w in enumerate(other):
                before, row[j + 1] = row[j + 1], before + 1 if w == word else max(row[j], row[j + 1])
        total = len(one) + len(other)
        assert near_copies.alike(np.array(one, int), np.array(other, int)) == (total - 2 * row[-1] <= int(total * 0.2 + 1e-9))
