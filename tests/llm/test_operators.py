"""Operators on text, pages and vectors against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributa.llm import html_text, jaccard, mixing, near_vectors, neighbours, packing, passages, repeated_strings, sharding, toxicity

DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Random words with copies, near copies, a shared passage and odd rows; ``size`` is a column no operator may use."""
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("abcdefgéñ"), 5)) for _ in range(400)])
    out = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 160, 40)]
    passage = " ".join(rng.choice(words, 45))
    out += [out[3], out[3], f"{out[5]} {passage} {out[6]}", f"{passage} x", passage, " ".join(passage.split() * 3)]
    base = rng.choice(words, 120)
    for n in range(12):
        near = base.copy()
        near[rng.integers(0, 120, n // 3)] = "zz"
        out.append(" ".join(near).upper() if n == 4 else " ".join(near))
    out += [None, "", " \t\n", "one", "one two", "long " * 3000]
    return [(i, t, [None, "a", "b", "b"][i % 4], "x") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups(ids, links):
    parent = {i: i for i in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_mix_reaches_its_targets(documents, texts):
    mix, rows = mixing.mix_sources(documents, block=64)
    rows = rows.collect()
    sizes = {i: len(words_of(t)) for i, t, *_ in texts}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) < 1 for s, t in targets.items())
    assert mix.groupBy().sum("length").first()[0] == sum(taken.values())


def plain_targets(sizes):
    """Sources in order weigh 5, 2, 1, repeating, and share 150 percent of all words, each up to twice its own."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1] * len(sizes), strict=False))
    targets, rest = {}, 1.5 * sum(sizes.values())
    while open_sources := [s for s in sizes if s not in targets]:
        share = rest / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * share > 2 * sizes[s]]
        for s in full or open_sources:
            targets[s] = 2 * sizes[s] if full else weights[s] * share
        rest -= sum(2 * sizes[s] for s in full)
    return targets


def test_targets_follow_the_weights(spark):
    sizes = {"b": 700, "a": 300, "é": 2000, "c": 900, "Z": 1500, None: 400}
    rows = [(k, "w " * 50, source) for source, n in sizes.items() for k in range(n // 50)]
    _, taken = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("doc_id", F.monotonically_increasing_id()))
    found = {r["source"]: r["target"] for r in taken.collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_shards_are_near_equal(spark):
    rng = np.random.default_rng(12)
    # Three large groups of equal texts among many small ones.
    texts = ["x" * int(n) for n in rng.integers(1, 900, 1500)] + ["y" * 400] * 60 + ["z" * 20_000] * 2 + ["w" * 30_000]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    filled, groups_of = Counter(), Counter()
    for r in rows:
        filled[r["shard"]] += r["size"]
        groups_of[texts[r["doc_id"]]] += r["size"]
    assert len(filled) == 8
    assert max(filled.values()) <= sum(filled.values()) / 8 + max(groups_of.values())
    assert min(filled.values()) > 0.5 * sum(filled.values()) / 8


def test_shards_keep_equal_texts_together(documents, texts):
    rows = sharding.shard_documents(documents, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == [i for i, *_ in texts]
    by_text = {}
    slots = {}
    for r in rows:
        text = texts[r["doc_id"]][1] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, crc32(text.encode()))
        assert by_text.setdefault(text, r["shard"]) == r["shard"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("window", [9, 35])
def test_repeated_passages(documents, texts, window):
    seen = Counter(tuple(w[k : k + window]) for _, t, *_ in texts for w in [words_of(t)] for k in range(len(w) - window + 1))
    for r in passages.remove_passages(documents, window).collect():
        words = words_of(texts[r["doc_id"]][1])
        gone = {j for k in range(len(words) - window + 1) if seen[tuple(words[k : k + window])] > 1 for j in range(k, k + window)}
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept_text"] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_passage_lengths_double_up_to_the_window():
    assert (passages.levels(35), passages.levels(9), passages.levels(1)) == ([9, 18, 35], [9], [1])


@pytest.mark.parametrize("sorted_bytes", [repeated_strings.SORTED_BYTES, 400])
def test_strings_of_earlier_documents(documents, texts, sorted_bytes):
    first: dict[bytes, int] = {}
    expected = {}
    for i, t, *_ in texts:
        data = (t or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(gone), bytes(b for j, b in enumerate(data) if j not in gone))
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in repeated_strings.remove_repeats(documents, sorted_bytes=sorted_bytes).collect()} == expected


def test_parts_of_a_common_run_hold_bounded_pieces_and_lose_nothing():
    rng = np.random.default_rng(8)
    # One run of 16 bytes in 300 surroundings, some of them equal, as it arrives from many documents.
    around = [(rng.bytes(34), rng.bytes(34)) for _ in range(60)]
    pieces = [(7, k, k, 0, 84, around[k % 60][0] + b"a very common on" + around[(k * 7) % 60][1]) for k in rng.permutation(300).tolist()]
    arrived = [pa.record_batch([pa.array(c) for c in zip(*pieces[k : k + 50], strict=True)], list("abcdef")) for k in range(0, 300, 50)]
    rows = pa.Table.from_batches(repeated_strings._search(50, 2000)(iter(arrived))).to_pylist()
    first = {}
    for r in rows:
        if r["string"] is not None:
            first[r["string"]] = min(first.get(r["string"], 300), r["doc_id"])
    found = {(r["key"], j) for r in rows if r["string"] is None or r["doc_id"] > first[r["string"]] for j in range(r["start"], r["end"])}
    seen, expected = {}, set()
    for _, key, *_, text in sorted(pieces, key=lambda p: p[1]):
        for j in range(35):
            if seen.setdefault(text[j : j + 50], key) < key:
                expected.update((key, i) for i in range(j, j + 50))
    assert expected and found == expected


def test_maximal_repeats_leave_out_later_starts():
    # Sorted suffixes that share 5, 3, 5 bytes; the last two are preceded by the same byte.
    found = list(repeated_strings.maximal_repeats([0, 5, 3, 5], [1, 2, 7, 7], [4, 1, 2, 3]))
    assert found == [(5, 0, 1, 1), (3, 0, 3, 1)]


def test_near_duplicate_documents(documents, texts):
    sets = {}
    for i, t, *_ in texts:
        w = words_of(t and t.translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    expected = groups(sets, links)
    rows = jaccard.near_duplicates(documents, words=3, percent=90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_a_common_shingle_does_not_pair_documents(spark):
    # One text of each task holds phrases that 40 texts share; all other words occur once.
    phrases = [f"as we{k} know" for k in range(12)]
    rows = [(i, " ".join(f"{phrases[k]} w{i}x{k}" if i % 100 == 0 else f"w{i}x{k} v{i}x{k}" for k in range(12))) for i in range(4000)]
    documents = spark.createDataFrame(spark.sparkContext.parallelize(rows, 40), "doc_id long, text string")
    signed = jaccard.signatures(documents, 3, 90)
    lists = signed.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count()
    assert lists.agg(F.max("count")).first()[0] == 1


def test_sketches_never_part_similar_sets(spark):
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(w if rng.random() > i / 400 else f"x{i}y{k}" for k, w in enumerate(words)) for i in range(20)]
    sets = [{tuple(t.split()[k : k + 3]) for k in range(298)} for t in texts]
    signed = jaccard.signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90).collect()
    bits = {r["doc_id"]: [int(w) % (1 << 64) for w in r["sketch"]] for r in signed}
    for a in range(20):
        for b in range(a):
            assert sum((x ^ y).bit_count() for x, y in zip(bits[a], bits[b], strict=True)) <= len(sets[a] ^ sets[b])


def test_packing_round_trip(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary().replace(".tiktoken", ".json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in texts}
    rows = packing.pack_documents(documents, length=256).collect()
    pieces, places = {}, {}
    for r in rows:
        part = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], dtype="<u4")
        assert r["ids_crc32"] == crc32(part.tobytes())
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(x) for i, x in ids.items()}
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 256
    # No two sequences would fit into one.
    assert sum(sorted(sum(n for _, n in sequence) for sequence in places.values())[:2]) > 256


def test_added_tokens_and_long_runs(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary().replace(".tiktoken", ".json"))
    odd = ["one<|endoftext|>two", "a" + " " * 1_200_000 + "b"]  # made up for the test
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), 1 << 21, packing.default_vocabulary()).collect()
    ids = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], dtype="<u4") for t in odd]
    assert {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in rows} == {i: (len(x), crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_toxicity_learns_inflected_words(spark):
    # Made-up insults: words that begin with "grobl".
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        words = list(rng.choice(["river", "stone", "walks", "green", "table", "seven"], 30))
        if i % 8 == 0:
            words[int(rng.integers(30))] = "grobl" + str(rng.choice(["ak", "ino", "ush"]))
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    test = spark.createDataFrame([(1, "seven groblix walks"), (2, "green river"), (3, None), (4, "")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(test, frame, ["doc_id"]).collect()}
    assert scores[1] > 0.3 > scores[2] == scores[3] == scores[4]


def test_clauses_are_read_whole():
    # Made-up insults in made-up sentences.
    reader = toxicity.ClauseReader({"grobl": True, "murk": False})
    for clause, pattern, offences in [
        ("you idiot", ("insult", "aimed", "", ""), 1),
        ("an idiot he is not", ("insult", "aimed", "negated", ""), 1),
        ("idiot, they called him", ("insult", "aimed", "", "reported"), 1),
        ("to kill time", ("threat", "", "", ""), 1),
        ("never not a groblix", ("insult", "", "", ""), 1),
        ("murky groblino, i kill you", ("threat", "aimed", "", ""), 3),
        ("green river", ("", "", "", ""), 0),
    ]:
        assert reader.read(clause) == (pattern, offences)
    text = "Hello. " * 3 + "You idiot! " * 50 + "He said murky. " + "fine words " * 50_000
    found = {p: n for p, n in zip(toxicity.PATTERNS, reader.counts(text), strict=True) if n}
    assert found == {("insult", "aimed", "", ""): 50, ("doubtful", "aimed", "", "reported"): 1}


def test_the_composed_grammar_agrees_with_its_parts():
    rng = np.random.default_rng(3)
    tags = ["doubtful", "insult", "threat", "target", "negation", "speech"]
    for _ in range(200):
        state, parts = ("",) * 4, [""] * 4
        for tag in rng.choice(tags, 6):
            state = toxicity.GRAMMAR[state][tag]
            parts = [table.get((own, tag), own) for table, own in zip(toxicity.TRANSDUCERS, parts, strict=True)]
        assert state == tuple(parts)


def test_page_text(spark):
    page = (
        '<html><head><title>t</title><script>"<p>no</p>"</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
        '<div class="cookie-notice">We use cookies</div><{0}><h1>Head &amp; line {1}</h1><p>First <b>bold</b><br>part\n {1}.<p>Second {1} {2}</p>'
        '<aside>More</aside><form>Name <input></form></{0}><div class="comments"><p>Great!</p></div><footer>(c)</footer></body>'
    )
    filler = "words that fill the article " * 4
    rows = [(i, f"https://h{i % 2}.example/{i}", page.format(["article", "div"][i % 2], i, filler)) for i in range(8)]
    rows += [(8, None, None), (9, "https://h0.example/9", "")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Head & line {i}\n\nFirst bold part {i}.\n\nSecond {i} {filler.strip()}" for i in range(8)} | {8: "", 9: ""}


def test_page_text_keeps_sections_with_telling_names(spark):
    kept = (
        "<article><h1>Shares</h1><div class='market-share'><p>One third.</p></div><section id='related-work'><p>Others.</p></section>"
        "<div class='article-header'><p>By hand.</p></div><p data-x=it's>It's one.</p><p title='a > b'>Two.</p><p data-y=o'clock>Three.</p>"
    )
    gone = "<div class='share-buttons'>Send</div><div class='related'><p>More</p></div><div class='post-comments'><p>Nice</p></div><div id=newsletter-signup>Join</div></article>"
    page = spark.createDataFrame([(1, "https://h.example/1", f"<html><body>{kept}{gone}<p>Imprint</p></body></html>")], "page_id long, url string, html string")
    assert html_text.extract_text(page).first()["text"].split("\n\n") == ["Shares", "One third.", "Others.", "By hand.", "It's one.", "Two.", "Three."]


def test_page_text_keeps_whole_articles(spark):
    def words(*seed):
        return " ".join(np.random.default_rng(seed).choice(["salt", "flour", "oven", "stir", "rest", "serve"], 60))

    rows, expected = [], []

    def add(host, html, *parts):
        rows.append((len(rows), f"https://{host}.example/{len(rows)}", f"<html><body>{html}</body></html>"))
        expected.append("\n\n".join(parts))

    menu, legal = '<ul><li><a href="/">Home</a><li><a href="/a">All</a></ul>', "<div class=low><p>All rights are with the cooks.</p></div>"
    for n in range(12):
        # Subheadings that recur on every page, in a marked article and in an unmarked one.
        text = words(1, n)
        add("marked", f"{menu}<article><h1>Dish {n}</h1><h2>Ingredients</h2><p>{text}</p></article>{legal}", f"Dish {n}", "Ingredients", text)
        add("plain", f"{menu}<div class=text><h2>Ingredients</h2><p>{text}</p></div>{legal}", "Ingredients", text)
        # A headline and a lead beside the block of text.
        parts = f"Dish {n}", f"Lead {n} of it", text, words(2, n)
        add("lead", "{}<div id=page><h1>{}</h1><p>{}</p><div class=text><p>{}</p><p>{}</p></div></div>{}".format(menu, *parts, legal), *parts)
        # An article in two blocks side by side.
        add("halves", f"{menu}<div class=one><p>{text}</p></div><div class=two><p>{words(2, n)}</p></div>{legal}", text, words(2, n))
    for n in range(16):
        # One article on 15 of 16 pages, with different menus.
        text = words(3, n // 15)
        add("again", f"<ul><li><a href='/{n}'>Page {n}</a></ul><article><p>{text}</p></article>", text)
        add("bare", f"<ul><li><a href='/{n}'>Page {n}</a></ul><div class=text><p>{text}</p></div>", text)
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict(enumerate(expected))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(900, 16))
    matrix[100:160] = matrix[100] + 0.02 * rng.normal(size=(60, 16))
    return matrix.astype(np.float32)


def test_vector_searches(spark, vectors, monkeypatch):
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    exact = vectors.astype(np.float64)
    scores = exact @ exact.T
    np.fill_diagonal(scores, -np.inf)
    found: dict[int, set] = {}
    for r in neighbours.nearest_neighbours(frame, frame.filter("vec_id % 20 = 0"), 10).collect():
        assert r["score"] == pytest.approx(scores[r["query_id"], r["vec_id"]])
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert sorted(found) == list(range(0, 900, 20))
    assert np.mean([len(ids & set(np.argsort(-scores[q])[:10].tolist())) / 10 for q, ids in found.items()]) >= 0.9

    unit = exact / np.linalg.norm(exact, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component = groups(range(904), np.argwhere(linked).tolist())
    for rows_per_shard in (1000, 300, 225):  # one, three and four shards
        monkeypatch.setattr(near_vectors, "ROWS_PER_SHARD", rows_per_shard)
        rows = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_duplicate_vectors(frame).collect()}
        assert rows == {i: (int(linked[i].sum()) if i < 900 else 0, component[i]) for i in range(904)}


def test_nearest_of_many_equal_vectors():
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(3000, 16))
    equal = rng.permutation(3000)[:1000]
    matrix[equal] = matrix[equal[0]]
    ids = np.arange(3000)
    asked = np.concatenate([np.sort(equal)[::50], np.setdiff1d(ids, equal)[::50]])
    search = neighbours.permutation_search(np.unique(matrix[:250], axis=0)[:128], 20)(ids, matrix)
    found: dict[int, list] = {}
    for r in pa.Table.from_batches(search(asked, matrix[asked])).to_pylist():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    shares = []
    for q in asked:
        scores = (matrix * matrix[q]).sum(axis=1)
        scores[q] = -np.inf
        shares.append(len(set(found[q]) & set(np.lexsort((ids, -scores))[:20].tolist())) / 20)
    assert min(shares[:20]) == 1
    assert np.mean(shares[20:]) >= 0.9


def test_links_beside_many_equal_vectors():
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(3000, 16))
    equal = rng.permutation(3000)[:1000]
    matrix[equal] = matrix[equal[0]]
    pairs = np.setdiff1d(np.arange(3000), equal)[:200]
    matrix[pairs[::2]] = matrix[pairs[1::2]] + 0.01
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    ids = np.arange(3000)
    found = np.zeros(3000, dtype=int)
    for r in pa.Table.from_batches(near_vectors.link_search(0.95)(ids, matrix)(ids, matrix)).to_pylist():
        found[r["vec_id"]] += r["links"]
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    # A large group is found whole, nothing is linked that should not be, and other links are found at the promised rate.
    assert found[equal].tolist() == expected[equal].tolist()
    assert (found <= expected).all()
    others = np.setdiff1d(ids, equal)
    assert found[others].sum() >= 0.99 * expected[others].sum()


def test_copies_of_vectors_count_one_by_one(spark, monkeypatch):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(400, 16)).astype(np.float32)
    # Half of all rows are copies, with near ones beside them and, among those, copies again.
    matrix[50:250], matrix[250:260], matrix[260:265] = matrix[50], matrix[50] + np.float32(0.01), matrix[250] - np.float32(0.02)
    ids = rng.permutation(400) + 7
    unit = matrix / np.linalg.norm(matrix.astype(np.float64), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component = groups(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in np.argwhere(linked)])
    frame = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, matrix, strict=True)], "vec_id long, embedding array<float>")
    for rows_per_shard in (1000, 70):
        monkeypatch.setattr(near_vectors, "ROWS_PER_SHARD", rows_per_shard)
        rows = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.near_duplicate_vectors(frame).collect()}
        assert rows == {int(i): (int(n), component[int(i)], component[int(i)] == i) for i, n in zip(ids, linked.sum(axis=1), strict=True)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(none)[1].count() == sharding.shard_documents(none).count() == packing.pack_documents(none).count() == 0
    assert passages.remove_passages(none).count() == repeated_strings.remove_repeats(none).count() == jaccard.near_duplicates(none).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty, empty).count() == near_vectors.near_duplicate_vectors(empty).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
