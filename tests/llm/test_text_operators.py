"""Text operators against plain versions. All rows are made up for the tests."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtrail.llm import html_text, language_model, packing, quality_classifier, quality_rules, simhash
from airtrail.llm import suffix_dedup, token_counts, topk_search
from airtrail.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, encode_decode, encoding_digests, shared_codec
from airtrail.llm.suffix_array import suffix_array
from airtrail.llm.tokenizer import token_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# The extra columns have the names of results, which operators must not mix up.
SCHEMA = "doc_id long, text string, source string, fingerprint string, n_words string, length string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(11)
    words = ["river", "Stone", "über", "lamp.", "the", "of", "漢字", "a", "#tag", "wind\nmill", "grey|blue"]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=40))
    texts = prose + [f"{t} {shared} {t[:20]}" for t in prose[:12]] + prose[:3] + [prose[5] + " more", "x" * 5000, "ab" * 700]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return rows + [(None, "no id"), (None, prose[0]), (90, None), (91, ""), (92, " \n\t"), rows[3], rows[3], (7, "another text of id 7")]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "f", "9", "l") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def same(found, expected):
    key = lambda row: tuple((v is None, v if v is not None else 0) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_rule_measurements(docs, no_docs):
    expected = []
    for doc_id, text in ROWS:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        n = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)))
    ledger = quality_rules.rule_ledger(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    same(ledger.select(columns).collect(), expected)
    assert quality_rules.rule_ledger(no_docs).count() == 0


def test_rule_policies_and_ablation(spark):
    bit = quality_rules.rule_bit
    few, shout = bit("too_few_words"), bit("shouting")
    ledger = spark.createDataFrame([(0,), (few,), (few | shout,), (shout,), (shout,)], "failed_rules long")
    assert ledger.filter(quality_rules.rejected_by("base")).count() == 2
    assert ledger.filter(quality_rules.rejected_by("v1")).count() == 4
    found = {r.rule: (r.rejected, r.rejected_alone) for r in quality_rules.policy_ablation(ledger, "v1").collect()}
    assert found["too_few_words"] == (2, 1) and found["shouting"] == (3, 2) and found["symbol_heavy"] == (0, 0)


def plain_fingerprint(text: str) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, no_docs):
    prints = [plain_fingerprint(t or "") for _, t in ROWS]
    group = list(range(len(ROWS)))
    for i in range(len(ROWS)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(ROWS, group) if h == g and r[0] is not None), default=None) for g in group}
    same(simhash.near_duplicates(docs, 3).collect(), [(r[0], f"{p:016x}", least[g]) for r, p, g in zip(ROWS, prints, group)])
    assert simhash.near_duplicates(no_docs, 3).count() == 0


def test_anchors_cover_every_pair():
    rng = np.random.default_rng(3)
    halves = rng.integers(0, 1 << 32, 2000, dtype=np.uint64).astype(np.uint32)
    assert np.bitwise_count(halves ^ simhash.anchors(halves)).max() <= 1
    assert len(np.unique(simhash._syndromes(simhash.anchors(halves)))) == 1


def test_many_near_fingerprints_give_a_forest():
    values = np.array([0b111 & i for i in range(8)] + [0xFF00, 0xFF01], np.uint64)
    links = simhash._forest(values, 3)
    assert len(links) == 8


def test_suffix_array():
    rng = random.Random(5)
    for _ in range(3000):
        text = bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randint(0, 25)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("small", [False, True])
def test_repeated_passages(docs, no_docs, monkeypatch, small):
    if small:  # many blocks and parts
        monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 4000)
        monkeypatch.setattr(suffix_dedup, "PART_WINDOWS", 100)
    rows = [(suffix_dedup.LAST if i is None else i, (t or "").encode()) for i, t in ROWS]
    first: dict[bytes, int] = {}
    for i, t in sorted(rows):
        for p in range(len(t) - 49):
            first.setdefault(t[p : p + 50], i)
    expected = []
    for (doc_id, _), (i, t) in zip(ROWS, rows, strict=True):
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((doc_id, len(t), sum(gone), len(re.findall(rb"\x01+", gone)), hashlib.sha256(kept).hexdigest(), kept))
    found = suffix_dedup.remove_repeats(docs, 50)
    same(found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept").collect(), expected)
    assert suffix_dedup.remove_repeats(no_docs, 50).count() == 0


def test_encoding_equals_the_public_libraries(docs, no_docs):
    with open(RANKS, "rb") as lines:
        codec = BytePairCodec.from_lines(lines.read())
    other = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    json = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    json.encode_special_tokens = True
    rng = random.Random(2)
    marks = list("ab'sTRe 1٣\t\n\x0b\r\x1c\x85\xa0 éß漢😀#.,!́½") + ["  ", "'ll", "<|endoftext|>", "word", " \n"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 14))) for _ in range(3000)] + [t or "" for _, t in ROWS] + ["z" * 3000]
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text) == json.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text.encode()
    same([(r.doc_id, bytes(r.decoded).decode()) for r in encode_decode(docs, RANKS).collect()], [(i, t or "") for i, t in ROWS])
    assert encoding_digests(no_docs, RANKS).count() == 0


def best_fit(counts: Counter, capacity: int) -> int:
    gaps: Counter = Counter()
    bins = 0
    for length in sorted(counts.elements(), reverse=True):
        gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
        bins += gap is None
        gaps[gap] -= gap is not None
        gaps[(gap or capacity) - length] += 1
    return bins


@pytest.mark.parametrize("low,high", [(1, 1024), (300, 700), (1, 90), (341, 343)])
def test_packing_plan_is_as_good_as_best_fit(low, high):
    rng = random.Random(low)
    counts = Counter(rng.randint(low, high) for _ in range(3000))
    plan = packing.packing_plan(dict(counts), 1024)
    packed: Counter = Counter()
    for run in plan:
        assert run.bins > 0 and sum(run.lengths) <= 1024
        for length in run.lengths:
            packed[length] += run.bins
    assert packed == counts
    assert sum(run.bins for run in plan) <= 1.002 * best_fit(counts, 1024)


def test_packed_sequences_have_no_gaps(docs, no_docs):
    pieces = packing.token_pieces(docs, RANKS, 2, 64)
    found = packing.pack(pieces, 64).collect()
    assert Counter(r.doc_id for r in found if r.piece == 0) == Counter(i for i, _ in ROWS)
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == 64 or r.piece == 0
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack(packing.token_pieces(no_docs, RANKS, 2, 64), 64).count() == 0


def test_token_ledger(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    columns = "doc_id long, source string, lang string, text string, op string"
    first = spark.createDataFrame([(1, "a", "en", "one two", "upsert"), (2, "a", "en", "three", "upsert"), (3, None, "en", None, "upsert")], columns)
    second = spark.createDataFrame([(1, "b", "en", "one", "upsert"), (2, None, None, None, "delete"), (9, None, None, None, "delete")], columns)
    for batch, changes in ((0, first), (0, first), (1, second), (1, second), (0, second)):
        token_counts.commit_batch(changes, ledger, batch, RANKS)
    found = token_counts.token_totals(spark, ledger).select("source", "lang", "n_docs", "n_tokens").collect()
    same(found, [("b", "en", 1, 1), (None, "en", 1, 0)])
    with pytest.raises(ValueError):
        token_counts.commit_batch(first, ledger, 5, RANKS)
    token_counts.commit_batch(first.limit(0), ledger, 2, RANKS)
    totals = token_counts.token_totals(spark, ledger)
    same(totals.select("source", "lang", "n_docs", "n_tokens").collect(), [("b", "en", 1, 1), (None, "en", 1, 0)])
    # Totals read one row for each sum of a batch, and no document's entries.
    sums = token_counts._entries(spark, ledger, 3, "sum")
    assert sums.filter("doc_id is not null").count() == 0
    same(sums.select("source", "docs", "tokens").collect(), [("a", 2, 3), (None, 1, 0), ("a", -2, -3), ("b", 1, 1)])


def test_ids_of_every_character():
    """Letters and digits next to each character show which kind it is taken for."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        codec = BytePairCodec.from_lines(lines.read())
    other = tiktoken.Encoding("every", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [f"a{c}a!{c}!1{c}1" for c in map(chr, range(0x110000)) if not "\ud800" <= c <= "\udfff"]
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.2, (300, 6)).round(1)]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(400, None, "x"), (None, vectors[0], "x"), (420, [], "x")]
    rows += [(440, [0.1, None, 0.0, 0.0, 0.0, 0.0], "x"), (460, [float("nan")] * 6, "x"), (480, [float("inf")] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = topk_search.top_k(table, F.col("vec_id") % 20 == 0, 7, "vec_id", "embedding", 64).collect()
    whole = [[math.floor(64 * x) for x in v] for v in vectors]
    expected = []
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    same(found, expected)
    assert topk_search.top_k(table.limit(0), F.lit(True), 7, "vec_id", "embedding", 64).count() == 0


def test_language_model(docs, no_docs):
    held_out = F.col("doc_id") % 5 == 2
    split = lambda text: [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w] + [None]
    counts: Counter = Counter()
    for i, t in ROWS:
        if i is None or i % 5 != 2:
            counts.update(split(t))
    total = sum(counts.values()) + len(counts) + 1
    expected = [
        (i, len(split(t)), sum(w in counts for w in split(t)), round(sum(math.log10((counts[w] + 1) / total) for w in split(t)), 6))
        for i, t in ROWS
    ]
    found = language_model.score_texts(docs, held_out).collect()
    same([(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found], expected)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert language_model.score_texts(no_docs, held_out).count() == 0


def test_language_model_is_tuned_on_all_texts(spark):
    texts = ["the river runs", "a stone by the river"] + ["the lamp by the stone"] * 3
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    hashes, ends = language_model.tokens(texts)
    words, n = np.unique(hashes, return_counts=True)
    model, plain = language_model.MaxEntModel(), language_model.MaxEntModel()
    model.name(words[np.argsort(-n)])
    model.rows = np.random.default_rng(1).normal(size=model.rows.shape).astype(np.float32)
    # The same climb token by token, on plain lists of weights.
    numbers = model.number(hashes)
    contexts = model.features(model.before(numbers, ends))
    choices = []
    for k, number in enumerate(numbers):
        group = number % model.classes
        choices.append((model.row(contexts[:, k], model.classes), group, model.class_bias))
        choices.append((model.row(contexts[:, k], group), number // model.classes, model.word_bias[group]))
    plain.rows = model.rows.astype(np.float64)
    seen = np.zeros(plain.rows.shape)
    for rows_of, outcome, _ in choices:
        for row in rows_of:
            seen[row, outcome] += 1
    for _ in range(language_model.TUNING_ROUNDS):
        expected = np.zeros(plain.rows.shape)
        for rows_of, _, bias in choices:
            chances = np.exp(sum(plain.rows[row, : len(bias)] for row in rows_of) + bias)
            for row in rows_of:
                expected[row, : len(bias)] += chances / chances.sum()
        plain.rows += np.log((seen + language_model.DAMPING) / (expected + language_model.DAMPING)) / 3
    before = model.logs(numbers, ends).sum()
    language_model.tune(model, rows, seen.astype(np.float32))
    assert np.abs(model.rows - plain.rows).max() < 1e-4
    assert model.logs(numbers, ends).sum() > before


@pytest.mark.parametrize("n_tokens", [0, 50_000_000])
def test_language_model_probabilities_sum_to_one(n_tokens):
    model = language_model.MaxEntModel(n_tokens)
    model.rows = np.random.default_rng(1).normal(size=model.rows.shape).astype(np.float32)
    numbers = np.arange(model.words + 1)
    # Every outcome after the same two tokens.
    texts = np.stack((np.full_like(numbers, 5), np.full_like(numbers, 9), numbers), 1).ravel()
    last_two = model.logs(texts, np.arange(3, len(texts) + 1, 3)) - model.logs(np.array([5, 9]), np.array([2]))
    assert np.exp(last_two).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_grows_with_the_corpus(spark, monkeypatch):
    small, large = (language_model.MaxEntModel(n) for n in (10**8, 10**10))
    assert large.words > small.words > language_model.MaxEntModel().words and len(large.rows) > len(small.rows)
    # Each word is followed by one of two others: 3,000 words are more than the smallest model can tell apart.
    rng = random.Random(3)
    chain = {i: rng.sample(range(3000), 2) for i in range(3000)}

    def text() -> str:
        words = [rng.randrange(3000)]
        while len(words) < 100:
            words.append(rng.choice(chain[words[-1]]))
        return " ".join(f"w{i}" for i in words)

    docs = spark.createDataFrame([(i, text()) for i in range(3000)], "doc_id long, text string").cache()

    def held_out_score() -> float:
        return language_model.score_texts(docs, F.col("doc_id") % 10 == 0).filter("held_out").agg(F.sum("score")).first()[0]

    fixed = held_out_score()
    monkeypatch.setattr(language_model, "SMALLEST_CORPUS", 3000)
    assert held_out_score() > 0.9 * fixed  # log probabilities are negative


def test_classifier_learns_and_scores_alike_in_any_batch(spark):
    rng = random.Random(8)
    good, bad = ["meadow", "walking", "letters", "under"], ["win$$$", "CLICK!!", "free***", "under"]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=60)), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:120]] + [(None, 1), (3, None), (999, 0)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_classifier.quality_score(model, F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(q) for i, _, q in rows[120:])
    assert 0 <= scores[500] <= 1
    texts = [t for _, t, _ in rows] + ["", "a"]
    assert model.scores(texts) == pytest.approx(np.array([model.scores([t])[0] for t in texts]), abs=1e-6)


def test_page_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>We use</div><article><header><h1>Title</h1></header><p>One &amp; <b>t</b>wo<br>three"
        "<p>four  five<script>x='<b>'</script><div class=comments>Nice!</div></article><footer>End</footer>"
    )
    assert html_text.read_page(page) == "Title One & two three four five"
    assert html_text.read_page("<div><p>a<p>b &lt;i&gt;</div><aside>no</aside> tail 1 < 2") == "a b <i> tail 1 < 2"
    assert html_text.read_page("") == ""


def test_wrapper_names_do_not_hide_the_article():
    story = "<p>A long story about a river.</p>"
    for name in ("content with-sidebar", "no-sidebar", "menu-open", "has-ads"):
        assert html_text.read_page(f"<div class='{name}'>{story}</div>") == "A long story about a river."
    for wrapper in ("<div class=sidebar>", "<form>", "<div class=page><div id=search>", "<div class=modal><main>"):
        page = f"<p>Home</p>{wrapper}<nav>Menu</nav><article>{story}<div class=comments><article>Nice!</article></div></article>"
        assert html_text.read_page(page) == "A long story about a river."
    # Short articles in side branches and those of comments are not the page's own.
    page = f"{story}<aside><article>More news</article></aside><div class=comments><article>{story * 3}</article></div>"
    assert html_text.read_page(page) == "A long story about a river."
    assert html_text.read_page(f"<article>{story}</article><div class=site-footer>End</div>") == "A long story about a river."
    assert html_text.read_page(f"{story}<div class=site-footer>End</div><div class=cookie-notice>We use</div>") == "A long story about a river."


def page_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://a.example/{i}", html) for i, html in enumerate(pages)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_paragraphs_beside_a_repeated_one_stay(spark):
    pages = [f"<div><p>By our staff</p><p>Story number {i}</p><p>It ends {i} days later</p></div>" for i in range(20)]
    assert page_texts(spark, pages) == [f"Story number {i} It ends {i} days later" for i in range(20)]


def test_copies_of_a_page_are_no_template(spark):
    story = "<div class=x1>Join our club</div><div class=x2>Story number {}</div>"
    pages = [story.format(0)] * 180 + [story.format(i) for i in range(1, 20)]
    assert page_texts(spark, pages) == ["Story number 0"] * 180 + [f"Story number {i}" for i in range(1, 20)]


def test_every_template_of_a_host_is_cut(spark):
    kinds = ("news", "blog", "shop")
    pages = [f"<div class={kinds[i % 3]}><div>Our {kinds[i % 3]}</div><p>Story number {i}</p></div>" for i in range(60)]
    assert page_texts(spark, pages) == [f"Story number {i}" for i in range(60)]


def test_versions_of_one_post_are_no_template(spark):
    pages = [f"<div id=post-{i // 10}><p>Story number {i // 10}</p><p>Seen {i} times</p></div>" for i in range(40)]
    assert page_texts(spark, pages) == [f"Story number {i // 10} Seen {i} times" for i in range(40)]


@pytest.mark.parametrize("n", [2, 3, 8, 9, 30])
def test_template_does_not_depend_on_the_number_of_pages(spark, n):
    pages = [f"<div><b>Join our club</b></div><div><p>Story {i}</p><p>End {i}</p></div><div>Write to us</div>" for i in range(n)]
    assert page_texts(spark, pages) == [f"Story {i} End {i}" for i in range(n)]


def test_template_inside_marked_articles_is_cut(spark):
    page = "<p>Home</p><article><div>Join <i>our</i> club</div><p>Story {0}</p><p>End {0}</p></article>"
    assert page_texts(spark, [page.format(i) for i in range(40)]) == [f"Story {i} End {i}" for i in range(40)]
    # Three articles with a common paragraph may be versions of one.
    assert page_texts(spark, [page.format(i) for i in range(3)]) == [f"Join our club Story {i} End {i}" for i in range(3)]


def test_versions_of_a_page_stay_whole(spark):
    story = "<p>A long story about a river.</p><p>It flows from the hills to the sea, past towns and mills.</p>"
    pages = [f"{story}<i>{i}</i>" for i in range(4)]
    assert page_texts(spark, pages) == [html_text.read_page(page) for page in pages]


def test_template_is_cut_where_brute_force_finds_it(spark):
    rng = random.Random(5)
    blocks = [[rng.choice(["Menu", "Home", f"Text {i}"]) if k % 2 else f"Line {i * (k > 1)}" for k in range(6)] for i in range(30)]
    importance = []
    for shown in map(Counter, zip(*blocks, strict=True)):
        importance.append(-sum(n / 30 * math.log(n / 30, 30) for n in shown.values()))
    assert min(importance) < html_text.MIN_IMPORTANCE < max(importance)
    expected = [" ".join(text for text, value in zip(page, importance, strict=True) if value >= html_text.MIN_IMPORTANCE) for page in blocks]
    assert page_texts(spark, ["".join(f"<p>{text}</p>" for text in page) for page in blocks]) == expected


def test_broken_markup():
    read = html_text.read_page
    assert read("<p title=\"a>b\">one <p title='it>two</p> <b>three</b> 4 < 5 <i six") == "one two three 4 < 5 <i six"
    assert read("one<!-- two > three") == read("one<script>two > three") == "one"
    assert read("<!-->one</b></i><li><b>two<li>three") == "one two three"


@pytest.mark.parametrize(
    "piece", ["<div ", "<a href='", "<a \">\" ", "<!x", "<div></b>", "<b><p></p>", "<!--", "<script", "<a href=\"x>y</a>", "<p class='"]
)
def test_time_grows_with_the_length_of_broken_pages(piece):
    # Quadratic time would take minutes for a page of this length.
    for end in ("", ">", "'>"):
        start = time.process_time()
        html_text.read_page(piece * 100_000 + end)
        assert time.process_time() - start < 10


def test_pages_that_are_empty_or_very_long(spark):
    schema = "page_id long, url string, html string, text string, host string, row int, nodes int"
    assert html_text.main_text(spark.createDataFrame([], schema)).collect() == []
    words = "river stone " * 200_000
    rows = [(1, None, f"<p>{words}</p>", "x", "y", 1, 1), (1, "no url", "", "x", "y", 1, 1), (None, None, None, None, None, None, None)]
    found = html_text.main_text(spark.createDataFrame(rows, schema)).collect()
    assert Counter((r.page_id, r.url, r.text, r.n_chars) for r in found) == Counter(
        [(1, None, words.strip(), len(words) - 1), (1, "no url", "", 0), (None, None, "", 0)]
    )


def test_site_template_is_cut(spark):
    rows = [(i, f"https://a.example/{i}", f"<div class=x1>Join our club</div><div class=x2>Story number {i}</div>", 1) for i in range(20)]
    rows += [(50, "https://b.example/", "<div class=x1>Join our club</div>", 1), (51, None, None, 1)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: f"Story number {i}" for i in range(20)} | {50: "Join our club", 51: ""}


def test_checksum_of_ids(spark):
    from airtrail.llm.queries import fold

    rows = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", fold(7).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.doc_id).encode()) % 7 for r in rows)


def test_long_white_space_is_encoded_like_other_text(spark):
    spark.sparkContext.addFile(RANKS)
    for text in ("", "a b", "word" + " " * 100_500 + "word", " \n" * 60_000):
        expected = shared_codec("byte_bpe_50k.tiktoken").encode(text)
        assert token_ids("byte_bpe_50k.tiktoken", text).tobytes() == expected
