"""Corpus operators on small hand-made tables, compared with plain versions of the same rules."""

import hashlib
import itertools
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidelake.llm import chat, exact, html, importance, mixing, near, packing, rules, toxicity, warc, words

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = "[^\x20\x09-\x0d]+"
RNG = np.random.default_rng(7)
LEXICON = ["".join(RNG.choice(list("abcdefghijklmnopqrstuvwxyz"), RNG.integers(2, 9))) for _ in range(3000)]


def prose(n, rng=RNG):
    return " ".join(rng.choice(LEXICON, n))


def documents(spark, texts, **columns):
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).withColumns({k: F.lit(v) for k, v in columns.items()})


ODD_TEXTS = [None, "", " \n\t", "a", "a", " a\n", "x" * 200_000, "é ü 漢字 \U0001f600", "a b c a b c a b c", "l\nl\n l\nl", "\x85 \xa0", "\x00"]


# --- exact duplicates


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def exact_by_hand(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), doc))
    return sorted(
        (doc, min(groups[s])[1], len(groups[s]), doc == min(groups[s])[1], hashlib.sha256(s.encode()).hexdigest())
        for doc, text in rows
        for s in [squeezed(text)]
    )


@pytest.mark.parametrize("piece, primes", [(65536, exact.PRIMES), (7, exact.PRIMES), (5, (3, 5))])
def test_exact_duplicates_match_plain_grouping(spark, piece, primes):
    # The tiny primes give different texts the same fingerprint, which the comparison must tell apart.
    texts = [*ODD_TEXTS, *(["same text again"] * 40), "sametextagain ", "b", "c", "ab", "ba", "abcdefghijkl", "abcdefghijkm"]
    got = exact.exact_duplicates(documents(spark, texts, keep_id="clash", kept=1), piece, primes).collect()
    assert sorted(map(tuple, got)) == exact_by_hand(list(enumerate(texts)))


def test_fingerprints_of_pieces_join():
    base, prime = exact.BASES[0], exact.PRIMES[0]
    data = RNG.integers(0, 256, 200_000).astype(np.uint8)
    powers = exact._powers(base, prime)
    whole = exact.fingerprint(data, powers, base, prime)
    for cut in (0, 1, 65536, 131_071, 200_000):
        left, right = (exact.fingerprint(x, powers, base, prime) for x in (data[:cut], data[cut:]))
        assert exact.joined(left, right, len(data) - cut, base, prime) == whole


# --- near duplicates


def similarity(a, b):
    bags = []
    for text in (a, b):
        w = re.findall(WORD, text or "")
        runs = [tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))] if w else []
        bags.append(Counter(runs))
    union = sum((bags[0] | bags[1]).values())
    return sum((bags[0] & bags[1]).values()) / union if union else 1.0


def classes_by_hand(texts, threshold=0.8):
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if similarity(texts[i], texts[j]) >= threshold:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(texts))]


def changed(text, n, rng):
    w = text.split()
    for i in rng.choice(len(w), n, replace=False):
        w[i] = str(rng.choice(LEXICON))
    return " ".join(w)


def test_outlines_never_rule_out_bags_that_overlap_enough():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 400).astype(np.uint64)
    bags = []
    for changed in rng.integers(0, 120, 60):
        runs = np.concatenate([base[changed:], rng.integers(0, 2**63, changed // 2).astype(np.uint64)])
        bags.append((np.sort(runs), rng.choice([1, 1, 1, 2, 300], len(runs))))
    offsets = np.concatenate([[0], np.cumsum([len(h) for h, _ in bags])])
    outline = near.outlines(np.concatenate([h for h, _ in bags]), np.concatenate([n for _, n in bags]), offsets)
    size = np.array([n.sum() for _, n in bags])
    ids = np.arange(len(bags))
    packed = []
    for h, n in bags:
        pairs = np.empty(len(h), dtype=[("h", "<u8"), ("n", "<u4")])
        pairs["h"], pairs["n"] = h, n
        packed.append(pairs.tobytes())
    for threshold in (0.3, 0.5, 0.8):
        found = set(zip(*map(np.ndarray.tolist, near.plausible_pairs(ids * 0, ids, ids, size, outline, threshold))))
        alike = {(a, b) for a in ids.tolist() for b in range(a + 1, len(ids)) if near.overlap(packed[a], packed[b]) >= threshold}
        assert alike <= found


def test_blocks_that_span_batches_are_compared_whole():
    outline = np.ones((1, near.BINS), np.uint8).tobytes()
    rows = [(block, doc) for block, docs in ((1, range(5)), (2, range(5, 7)), (3, [7])) for doc in docs]
    batches = []
    for start in range(0, len(rows), 3):
        block, doc = zip(*rows[start : start + 3])
        columns = [block, doc, doc, [near.BINS] * len(doc), [outline] * len(doc)]
        batches.append(pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "doc_id", "root", "n_runs", "outline"]))
    got = [(r["a"], r["b"]) for out in near._pairs_of_blocks(0.8)(iter(batches)) for r in out.to_pylist()]
    assert sorted(got) == [(a, b) for a in range(5) for b in range(a + 1, 5)] + [(5, 6)]


def test_near_duplicates_find_the_classes_of_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    texts = list(ODD_TEXTS)
    for size, edits in ((1, 0), (2, 1), (3, 2), (12, 1), (25, 3), (40, 2)):
        first = prose(200, rng)
        texts += [first, *(changed(first, edits, rng) for _ in range(size))]
    texts += [prose(80, rng) for _ in range(40)] + ["word " * 30, "word " * 33, "word " * 60]
    got = {r.doc_id: r for r in near.near_duplicates(documents(spark, texts, class_id=0)).collect()}
    expected = classes_by_hand(texts)
    assert [got[i].class_id for i in range(len(texts))] == expected
    sizes = Counter(expected)
    assert all(got[i].class_size == sizes[c] and got[i].kept == (i == c) for i, c in enumerate(expected))


def test_large_buckets_are_compared_completely(spark):
    """A few alike texts among hundreds that share a long passage, and so a bucket, but are not alike."""
    rng = np.random.default_rng(11)
    passage = prose(150, rng)
    texts = [f"{passage} {prose(25, rng)}" for _ in range(900)]
    texts += [f"{text} more" for text in texts[:12]]
    got = {r.doc_id: r.class_id for r in near.near_duplicates(documents(spark, texts), bands=2, rows=1).collect()}
    assert got == {i: i if i < 900 else i - 900 for i in range(912)}


def test_signatures_estimate_weighted_similarity_without_bias():
    rng = np.random.default_rng(5)
    left = {int(k): int(rng.integers(1, 40)) for k in rng.integers(1, 2**60, 60)}
    right = {k: max(1, v - int(rng.integers(0, 9))) for k, v in left.items()} | {int(k): 5 for k in rng.integers(1, 2**60, 20)}
    keys = set(left) | set(right)
    truth = sum(min(left.get(k, 0), right.get(k, 0)) for k in keys) / sum(max(left.get(k, 0), right.get(k, 0)) for k in keys)
    hashes = np.array([*left, *right], np.uint64)
    counts = np.array([*left.values(), *right.values()])
    a, b = near.signatures(hashes, counts, np.array([0, len(left), len(hashes)]), 20_000)
    assert abs((a == b).mean() - truth) < 4 * np.sqrt(truth * (1 - truth) / 20_000)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in near.components(links).collect()}
    assert roots == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_further_links_join_classes_without_repeating_their_links(spark, monkeypatch):
    first = [(i, i - i % 10) for i in range(10, 100) if i % 10]
    more = [(15, 27), (33, 20), (5, 38), (71, 3), (44, 45), (200, 201)]
    table = lambda links: spark.createDataFrame(links, "a long, b long")
    want = {r.node: r.root for r in near.components(table(first + more)).collect()}
    roots, written, stored = near.components(table(first)), [], near.stored

    def counted(df, label):
        out = stored(df, label)
        written.append(out.count())
        return out

    monkeypatch.setattr(near, "stored", counted)
    got = near.joined_classes(roots, table(more)).collect()
    assert {r.node: r.root for r in got} == want and len(got) == len(want)
    assert max(written) <= len(more)


# --- statistics and rules


def counts_by_hand(text):
    w = re.findall(WORD, text or "")
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    found, inside, seen, again = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        inside |= {i, i + 1, i + 2} if found[window] > 1 else set()
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)


def test_text_counts_match_plain_counting():
    texts = ODD_TEXTS + ["a b a b a b", "# | #\n# | #", "x y z\n\nx y z\n", prose(500)] + ["".join(RNG.choice(list("ab \n|é\x0b"), 60)) for _ in range(300)]
    counts = rules.text_counts(pa.array(texts, pa.string()))
    names = rules.COUNTS[:5]
    assert [tuple(int(counts[c][i]) for c in names) for i in range(len(texts))] == [counts_by_hand(t) for t in texts]


def test_learned_rules_reject_what_labels_call_bad(spark):
    rng = np.random.default_rng(1)
    good = [prose(int(rng.integers(60, 200)), rng) for _ in range(90)]
    bad = [" ".join(w + "###" for w in prose(80, rng).split()) for _ in range(60)]
    docs = documents(spark, good + bad + ODD_TEXTS, base_failed="clash")
    labels = spark.createDataFrame([(i, int(i < 90), 0) for i in range(150) if i % 5], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in rules.quality_verdicts(docs, labels).collect()}
    assert len(got) == len(good + bad + ODD_TEXTS)
    assert all(got[i].kept for i in range(90)) and not any(got[i].kept for i in range(90, len(got)))
    unlabelled = rules.quality_verdicts(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 150
    assert rules.quality_verdicts(docs.limit(0), labels).count() == 0


# --- toxicity


def test_factorization_machine_learns_an_interaction():
    # Made-up terms: either of a pair is harmless alone, both together are marked.
    rng = np.random.default_rng(2)
    texts, marks = [], []
    for _ in range(3000):
        a, b = rng.random(2) < 0.5
        texts.append(" ".join([*(["insultword"] if a else []), *(["groupword"] if b else []), *rng.choice(LEXICON[:50], 5)]))
        marks.append(float(a and b))
    hashed, at = toxicity.terms(pa.array(texts))
    learned = hashed[: at[2000]], at[:2001], np.array(marks[:2000])
    model = toxicity.fit(*learned, toxicity.select_terms(toxicity.count_terms(*learned), np.mean(learned[2])))
    scores = model.scores(*toxicity.terms(pa.array(texts[2000:])))
    assert ((scores > 0.5) == (np.array(marks[2000:]) > 0)).mean() > 0.98


def test_toxicity_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    rows = toxicity.score_toxicity(docs, model).join(labels.where(held_out), "doc_id").select("predicted", "toxic").collect()
    caught = [r.predicted for r in rows if r.toxic]
    assert np.mean(caught) > 0.85 and sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)
    odd = toxicity.score_toxicity(documents(spark, ODD_TEXTS, score="clash"), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_of_repeated_rows_and_without_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(0, 1, None)], "doc_id long, quality int, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = [r.score for r in toxicity.score_toxicity(docs.unionAll(docs), model).collect()]
    assert len(scores) == 2 * len(ODD_TEXTS) and len(set(scores)) == 1 and scores[0] < 0.1
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


# --- importance resampling


def test_resampling_keeps_clean_text_and_drops_junk(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    train = labels.where("doc_id % 2 = 0")
    drawn = importance.resample(docs, train)
    assert drawn.count() == docs.count()
    shares = {r.quality: r.s for r in drawn.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("s")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.2
    assert drawn.drop("kept").exceptAll(importance.resample(docs, train).drop("kept")).count() == 0


def test_resampling_draws_exactly_k(spark):
    docs = documents(spark, ODD_TEXTS + [prose(30) for _ in range(50)], key="clash")
    labels = spark.createDataFrame([(i, 1) for i in range(20, 40)], "doc_id long, quality int")
    for k in (0, 1, 17, 62, 100):
        assert importance.resample(docs, labels, k=k).where("kept").count() == min(k, 62)
    assert importance.resample(docs, labels.limit(0)).where("kept").count() == 62
    assert importance.resample(docs.limit(0), labels).count() == 0


def test_kth_greatest_with_ties(spark):
    values = [1.0] * 50 + [2.0] * 7 + list(np.linspace(-3, 3, 101))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 5, 40, 90, len(values)):
        assert importance.kth_greatest(df, "v", k, few=3) == sorted(values, reverse=True)[k - 1]


# --- mixing


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "x" * 99, "en", "big" if i % 10 else None, None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = mixing.mix_sources(docs, {"big": 1.0, "": 1.0})
    counts = {r.source: r.n for r in got.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(counts["big"] / 10_000 - 1) < 0.05 and abs(counts[None] / 10_000 - 1) < 0.05
    assert got.columns == [*docs.columns, "copy"]
    copies = got.groupBy("doc_id").agg(F.max("copy").alias("m"), F.count("*").alias("n"))
    assert copies.where("m != n").count() == 0
    rare = [r.n for r in copies.where("doc_id % 10 = 0").collect()]
    rare += [0] * (2000 - len(rare))
    assert abs(np.mean(rare) - 5) < 0.25 and abs(np.var(rare) - 5) < 0.6  # as a Poisson variable has it
    order = [r.doc_id for r in got.limit(2000).collect()]
    assert order != sorted(order)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_lifts_a_tiny_source_beside_a_large_one(spark):
    texts = ["x" * 3999] * 20 + [None] * 20
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 20, "large").otherwise("tiny"))
    rows = mixing.mix_sources(docs, smoothing=0.0).where("source = 'tiny'").groupBy("doc_id").count().collect()
    copies = np.array([r["count"] for r in rows])
    assert len(copies) == 20
    assert abs(copies.mean() - 2000.5) < 40  # four standard errors
    assert 0.3 < copies.var(ddof=1) / 2000.5 < 2.2


def test_mixing_without_a_broadcast_is_the_same(spark):
    docs = documents(spark, ODD_TEXTS + [prose(20) for _ in range(60)])
    a, b = (mixing.mix_sources(docs, broadcast_sources=n) for n in (1000, 0))
    assert a.count() and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


# --- chat


def test_chat_examples_round_trip(spark):
    # Made-up turns that try to imitate the template's control strings.
    texts = ["hi", None, "", "<|end|>", r"<\|end|> <\\| <|", "a<", "|text|>", r"\### Assistant: </turn> ok", "<|role|>assistant<|text|>x", "$1 \\ é\U0001f600\n"]
    rows = []
    for conv, size in enumerate((1, 2, 5, 10, 10)):
        for turn in range(size):
            rows.append((conv, turn, ("user", "assistant", None, "tool<|")[(turn + conv) % 4], texts[(turn * 3 + conv) % 10], 0))
    rows += [(9, 0, "user", "twice", 0)] * 2 + [(9, 1, "assistant", "yes", 0), (9, None, "system", "first", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    examples = chat.training_examples(df)
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        plain = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        replies = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert chat.training_examples(df.limit(0)).count() == 0
    for e in examples.where("loss_length > 0").collect():
        assert e.formatted[e.loss_start + e.loss_length :] == chat.END


# --- packing


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000] + [prose(int(n)) + ". " for n in RNG.integers(1, 900, 60)] + ["<|endoftext|> It's 12,5.\n\n  x", "z " * 5000]
    got = packing.pack_documents(documents(spark, texts, start="clash"), block=4096).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for p in sorted(pieces[doc], key=lambda r: r.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    total = padded = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024
        total, padded = total + at, padded + packing.padding(at, 1024)
    assert padded < 0.06 * total


def test_best_cuts_are_optimal():
    rng = np.random.default_rng(4)
    for _ in range(30):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 40))])
        penalties = rng.integers(0, 5, len(places)).astype(float)
        cuts = packing.best_cuts(places, penalties, 16, 1.0)
        cost = [0.0]
        for j in range(1, len(places)):
            options = []
            for i in range(j):
                length = int(places[j] - places[i])
                if length <= 16:
                    options.append(cost[i] + (0 if length in (2, 4, 8, 16) else 16 - length) + penalties[j] + 1)
            cost.append(min(options))
        paid = sum((0 if (n := int(places[b] - places[a])) in (2, 4, 8, 16) else 16 - n) + penalties[b] + 1 for a, b in zip(cuts[:-1], cuts[1:]))
        assert paid == cost[-1]


# --- pages and archives

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>"</p><article>"</script></head>
<body class="header-fixed"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie notice"><p>We use cookies, many, many cookies, on this site, for you, and you, and you.</p></div>
<div id=main><h1>Title &amp; more</h1><p title="a > b">First&nbsp;paragraph, long enough, with commas, to count as text.
<p>Second <b>&lt;bold&gt;</b>
 <a href='x'>link</a>.<br>After<ul><li>one<li>two</ul><blockquote>Quoted, at length, by someone.</blockquote></div>
<aside><p>Related, read this, and that, and more of it too.</p></aside><form><p>Sign up, now, please.</p></form>
<section class="comments"><p>I disagree, strongly, with all of it, always, and at length.</p></section><footer>&copy;</footer>"""


def test_article_text_without_what_surrounds_it(spark):
    expected = ["Title & more", "First paragraph, long enough, with commas, to count as text.", "Second <bold> link. After", "one", "two", "Quoted, at length, by someone."]
    assert html.main_text(PAGE) == "\n\n".join(expected)
    pages = [PAGE, None, "", "plain text", "<p>one</p>", "<" * 1000, "<!-- open", "<div>" * 5000 + "deep", "<script>never closed", "&am <p 'x>a</p>"]
    df = spark.createDataFrame([(i, None, p, 1) for i, p in enumerate(pages)], "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in html.extract_articles(df).collect()}
    assert [got[i].text for i in range(1, 5)] == ["", "", "plain text", "one"]
    assert all(r.n_chars == len(r.text) for r in got.values()) and len(got) == len(pages)
    assert html.extract_articles(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "around",
    [
        "<div class='site has-sidebar'>{}</div>",
        "<div class='layout no-sidebar'>{}</div>",
        "<div class='sidebar-left'>{}</div>",
        "<div id=search-page><div class=widget>{}</div></div>",
        "<form action=/page.aspx>{}</form>",
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_text_in_parts_named_after_the_layout(around, tag):
    title, text = "A title", "A paragraph, long enough, with commas, to count as the text of a page."
    comments = "<div id=comments><article class=comment-body><p>" + "No, never, not at all. " * 9 + "</p></article></div>"
    related = "<div class=related><article><p>Another page, and what it says.</p></article></div>"
    for header in ("<div class='entry-header'><h1>{}</h1></div>", "<h1>{}</h1>"):
        body = f"<{tag}>{header.format(title)}<div><p>{text}</p><p>{text}</p></div></{tag}>"
        assert html.main_text(around.format(body)) == "\n\n".join([title, text, text])
        if tag == "article":
            assert html.main_text(around.format(body + related) + comments) == "\n\n".join([title, text, text])
    assert html.main_text(f"<article><header><h1>{title}</h1></header><p>{text}</p></article>") == f"{title}\n\n{text}"


def test_archives_round_trip(spark):
    pages = [(i, u, h, 0) for i, (u, h) in enumerate([("http://a/ b\r\nX: 1", "<p>é</p>"), (None, None), ("http://c", ""), ("http://d", "<p>é</p>"), ("http://e", "x\r\n\r\ny" * 9000)] * 5)]
    pages += [(-3, "http://neg", "<p>é</p>", 0), (2**62, "http://big", "only one", 0)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest int").repartition(3)
    folder = warc.archive_folder(df)
    index = warc.write_archives(df, folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(pages)
    first = {}
    for page_id, _, body, _ in sorted(pages):
        first.setdefault(body or "", page_id)
    for page_id, _, body, _ in pages:
        r, data = got[page_id], (body or "").encode()
        assert r.payload_bytes == len(data)
        assert r.payload_digest == __import__("base64").b32encode(hashlib.sha1(data).digest()).decode()
        whole = first[body or ""] == page_id
        assert (r.record_type, r.refers_to) == (("response", None) if whole else ("revisit", first[body or ""]))
        assert r.html == (body or "" if whole else None)
    some = warc.read_records(index.where("page_id % 7 = 0"), folder, gap=0).collect()
    assert {r.page_id for r in some} == {p[0] for p in pages if p[0] % 7 == 0}
    long_only = warc.write_archives(df, warc.archive_folder(df) , min_bytes=100)
    assert long_only.count() == len(pages)
    empty = warc.archive_folder(df)
    assert warc.read_records(warc.write_archives(df.limit(0), empty), empty).count() == 0


def test_word_hashes_follow_words():
    texts = ODD_TEXTS + ["same other same", "other"]
    hashes, at = words.word_hashes(pa.array(texts, pa.string()))
    plain = [w for t in texts for w in re.findall(WORD, t or "")]
    assert len(hashes) == len(plain) == at[-1]
    assert len(set(hashes.tolist())) == len(set(plain)) == len(set(zip(hashes.tolist(), plain)))


# --- the pipeline


def test_pipeline_stages_feed_each_other(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= before
        before = out.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_pipeline_stages_keep_rows_without_a_doc_id_of_their_own(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    rng = np.random.default_rng(21)
    one, two, three, four = (prose(60, rng) for _ in range(4))
    rows = [(None, one), (None, two), (7, three), (7, four), (None, f"{three}  "), (8, two), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], DOCUMENTS)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        got = [(r.doc_id, r.text.strip()) for r in out.collect()]
        assert sorted(t for _, t in got) == sorted(["", one, two, three, four])
        assert {(None, one), (8, two), (7, four), (9, "")} <= set(got)
    given = spark.read.parquet(f"{folder}/documents.parquet")
    expected = corpus_pipeline.quality(spark, given, folder).count()
    repeated = given.withColumn("doc_id", F.when(F.col("doc_id") % 50 != 0, F.col("doc_id")))
    assert abs(corpus_pipeline.quality(spark, repeated, folder).count() - expected) <= 0.05 * expected


def test_exact_duplicates_keep_one_where_the_fullest_has_no_doc_id(spark):
    docs = spark.createDataFrame([(None, "a  b", "en", "s", None), (3, "a b", "en", "s", None), (None, "c", "en", "s", None)], DOCUMENTS)
    got = {(r.doc_id, r.keep_id, r.kept) for r in exact.exact_duplicates(docs).collect()}
    assert got == {(None, 3, False), (3, 3, True), (None, None, True)}
