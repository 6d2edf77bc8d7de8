"""Each corpus operator on small made-up rows, against a brute-force version or an exact round trip."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from driftwise.llm import components, embedding_dedup, exact_dedup, main_text, minhash_dedup
from driftwise.llm import quality_discriminant, quote_threads, repeated_passages, sentencepiece_codec, source_mixing, workspace
from driftwise.llm.queries import piece_model


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty and blank ones, exact and near copies, shared passages, one long text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeioußétn") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(25))
    found = [None, "", " \n", "One", "one\ttwo", "one two", "Same  text here.", "Same text here. ", "Same text here."]
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 90))]
        found.append(" ".join(base))
        if rng.random() < 0.5:
            base[rng.randrange(len(base))] = "CHANGED"
            found.append(" ".join(base))
        if rng.random() < 0.4:
            found.append(" ".join([*base[:10], passage, *base[10:20]]))
    found.append(" ".join(rng.choice(vocabulary) for _ in range(8000)))
    rng.shuffle(found)
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def components_of(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g
    }
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_golomb_round_trip():
    for values in ([0], [5, 5], sorted(random.Random(1).sample(range(2**48), 999))):
        assert exact_dedup.golomb_decode(*exact_dedup.golomb_encode(np.array(values))).tolist() == list(values)


def near_duplicates_by_brute_force(texts):
    sets = {}
    for i, t in texts:
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c, c == i) for i, c in components_of(sets, linked).items()}


def test_near_duplicates(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_duplicates(docs).collect()}
    assert found == near_duplicates_by_brute_force(texts)


def test_near_duplicates_that_share_a_long_passage(spark, monkeypatch):
    """Texts around the limit of similarity, in buckets that are cut into several slices."""
    monkeypatch.setattr(minhash_dedup, "SLICE_ROWS", 16)
    rng = random.Random(3)
    passage = [f"w{k}" for k in range(80)]
    texts = [(i, " ".join(passage + [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(4, 40))])) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_duplicates(docs).collect()}
    want = near_duplicates_by_brute_force(texts)
    assert found == want
    assert 1 < len({c for _, c, _ in want.values()}) < len(texts)


def unrepeated_by_brute_force(texts):
    seen, want = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        stretches = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {p for k, s in enumerate(stretches) if s in seen for p in range(k, k + 50)}
        seen.update(stretches)
        want[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    return want


def test_near_duplicates_store_less_than_the_texts(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=4000))) for i in range(60)]  # made-up texts
    rows += [(i + 60, f"{text} more") for i, text in rows[:20]]
    tables = []
    monkeypatch.setattr(minhash_dedup, "stored", lambda df, name: tables.append(workspace.stored(df, name)) or tables[-1])
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 60 for i in range(80)}
    size = sum(os.path.getsize(file.removeprefix("file://")) for table in tables for file in table.inputFiles())
    assert size < sum(len(text) for _, text in rows)


def test_near_duplicates_are_removed_by_row(spark):
    from corpus_pipeline import distinct_texts

    base = " ".join(f"w{i}" for i in range(60))
    rows = [(5, base), (7, base + " x"), (7, "another text with this id"), (None, base + " y"), (None, "a text without id"), (9, None)]
    kept = distinct_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[2], rows[4], rows[5]} and len(kept) == 4


def test_repeated_passages(docs, texts):
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(docs).collect()}
    assert found == unrepeated_by_brute_force(texts)


def test_a_passage_in_very_many_texts_does_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "OWNER_BYTES", 10_000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    settle = repeated_passages._earlier

    def watched(group):
        hashes = np.concatenate([repeated_passages._unplaned(h, np.uint64) for h in group.column("hashes").to_pylist()])
        assert np.unique(hashes, return_counts=True)[1].max(initial=0) <= 7  # blocks, not texts
        return settle(group)

    monkeypatch.setattr(repeated_passages, "_earlier", watched)
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))

    def own():
        return "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(120)))

    # Some texts share more than the passage: its edges then have stretches that few texts have.
    edges = [own() for _ in range(6)]
    texts = [(i, own() + rng.choice([*edges, ""]) + passage[rng.choice([0, 0, 9]) :] + rng.choice(edges) + own()) for i in range(150)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(docs).collect()}
    assert found == unrepeated_by_brute_force(texts)


def test_sentencepiece_matches_the_library(docs, texts):
    import sentencepiece

    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: r for r in sentencepiece_codec.encode_texts(docs, model).collect()}
    for i, t in texts:
        pieces = library.encode(t or "", return_type="proto").pieces
        assert found[i].ids == [p.id for p in pieces]
        assert list(zip(found[i].starts, found[i].ends, strict=True)) == [(p.begin, p.end) for p in pieces]
        assert found[i].decoded == library.decode(found[i].ids)


def test_source_mix_meets_its_targets(docs, texts):
    docs = docs.where("text is null or length(text) < 5000")  # no single text makes up its source
    texts = [(i, t if len(t or "") < 5000 else None) for i, t in texts]
    found = source_mixing.mix_sources(docs)
    again = {(r.doc_id, r.copies) for r in source_mixing.mix_sources(docs.repartition(3)).collect()}
    rows = found.collect()
    assert {(r.doc_id, r.copies) for r in rows} == again
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id][1])) and 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(len(words(t)) for _, t in texts))
    for source, words_wanted in target.items():
        assert abs(taken[source] - words_wanted) <= 45


def test_no_document_is_repeated_while_others_are_left_out(spark):
    rng = random.Random(8)
    sizes = [rng.randint(1, 90) for _ in range(600)] + [9000]  # one long text, about a quarter of its source
    rows = [(1000 * s + i, "w " * n, f"s{s}") for s in range(3) for i, n in enumerate(sizes)]
    found = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in found if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == round(own[0].target)
        assert max(r.copies for r in own) - min(r.copies for r in own) == (own[0].target != own[0].source_size)


def test_budget_is_spread_over_all_lengths():
    lengths = np.append(np.arange(1, 1001), 2_000_000)
    counts = np.append(np.full(1000, 5), 1)
    taken = source_mixing.fit_budget(lengths, counts, 1_000_000)  # the longest does not fit
    assert (lengths * taken).sum() == 1_000_000 and taken[-1] == 0
    assert all(0.3 < part.sum() / 500 < 0.5 for part in taken[:1000].reshape(10, 100))
    assert source_mixing.fit_budget(np.array([5, 1000]), np.array([10, 1]), 900).tolist() == [0, 1]


def test_targets_share_what_a_small_source_cannot_take():
    assert source_mixing.source_targets([10, 90, 100], [1, 1, 2]) == pytest.approx([30, 56.6667, 113.3333], abs=1e-3)
    assert source_mixing.source_targets([0, 0], [1, 2]) == [0, 0]


def test_quality_is_learnt(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choice(["tree", "house", "water", "runs", "and"]) for _ in range(rng.randint(5, 60))) + "." for _ in range(80)]
    bad = ["*** ".join(t.upper().split()) for t in good]  # made-up junk
    rows = [(i, t, int(i < 80)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, label int")
    measured = quality_discriminant.with_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = quality_discriminant.fit_discriminant(measured.where("doc_id % 4 <> 0"))
    scores = quality_discriminant.with_quality(measured, model).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert all((r.score > 0.5) == r.label for r in scores if r.doc_id % 4 == 0 and r.label is not None)


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 12))
    rows = [(i, (centres[i % 30] + rng.normal(size=12) * 0.12).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0, 2.0]), (905, [])]
    found = embedding_dedup.similar_vectors(spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>"))
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    want = components_of(range(340), [(int(a), int(b)) for a, b in np.argwhere(near) if a < b])
    want = {i: (int(near[i].sum()) - 1, c, c == i) for i, c in want.items()} | {i: (0, i, True) for i, _ in odd}
    assert {r.vec_id: tuple(r[1:]) for r in found.collect()} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.id: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 130)}) == 1
    assert found[0] != found[100]


PAGE = (  # made-up page
    "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    "<div class='ad'>Buy this very fine thing today and tomorrow.</div><article><h1>Title</h1><p>First &amp; <b>bold</b>\n text.<br>More."
    "<div class='comments'>I liked it.</div><p>Second words of the article.</p></article><footer>&copy; me</footer></body></html>"
)


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "no markup &lt;here"), (1, PAGE)], "page_id long, html string")
    found = sorted((r.page_id, r.text) for r in main_text.with_main_text(pages).collect())
    article = "Title\n\nFirst & bold text. More.\n\nSecond words of the article."
    assert found == [(1, article), (1, article), (2, ""), (3, ""), (4, "no markup <here")]


def test_an_article_inside_a_side_part_is_text():
    weights = {main_text.WORD: 1.0, main_text.LINK_WORD: -0.5, main_text.SIDE_WORD: -0.05, "tag other": -0.1}
    comment = "<div id='comments'><article class='comment-body'>I liked it.</article></div>"
    for wrapper in ("div class='elementor-widget'", "form", "div class='content has-sidebar'"):  # made-up pages
        end = wrapper.split()[0]
        page = f"<{wrapper}><article><p>The whole article.<div class=ad>Buy!</div></article>{comment}</{end}><aside>Also read this.</aside>"
        assert main_text.extract_main_text(page, weights) == "The whole article."
    page = "<div class='content has-sidebar'><p>No article element.</p></div><div class='sidebar'>Aside.</div>"
    assert main_text.extract_main_text(page, weights) == "No article element."


def test_replies_are_linked_by_their_quotes(spark):
    rows = [  # made-up messages
        (1, "a", 0, "Shall we meet on Monday?\n\nOr later?"),
        (1, "b", 1, "Monday is fine.\n\nAnn wrote:\n> Shall we meet\n> on  monday?"),
        (1, "c", 2, "> Monday is fine.\n>> Shall we meet on Monday?\nGood."),
        (1, "d", 3, "Something else"),
        (1, "e", 4, None),
        (2, "f", 5, "> Something else\nAnother list."),
    ]
    found = quote_threads.link_replies(spark.createDataFrame(rows, "scope long, id string, sent long, text string")).collect()
    assert [(r.id, r.reply_to, r.thread, r.depth) for r in found] == [
        ("a", None, "a", 0), ("b", "a", "a", 1), ("c", "b", "a", 2), ("d", None, "d", 0), ("e", None, "e", 0), ("f", None, "f", 0),
    ]
    assert [r.text for r in found][1:3] == ["Monday is fine.", "Good."]


def test_a_repeated_message_is_answered_where_it_was_last_written(spark):
    # Made-up messages: one short text again and again, each time with a reply; two are sent at the same moment.
    rows = [(1, f"m{i:03}", i, "Thanks." if i % 2 == 0 else f"> Thanks.\nReply {i}") for i in range(200)]
    rows += [(1, "same", 7, "Thanks."), (2, "other", 9, "Thanks."), (1, "undated", None, "Thanks."), (None, "x", 3, "> Thanks.")]
    messages = spark.createDataFrame(rows, "scope long, id string, sent long, text string")
    found = {r.id: r.reply_to for r in quote_threads.link_replies(messages).collect()}
    want = {r[1]: f"m{r[2] - 1:03}" if r[1][0] == "m" and r[2] % 2 else None for r in rows}
    assert found == want


def test_latest_authors_are_carried_across_slices(spark):
    """One paragraph that fills several slices, some of them with quotes only."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        quotes = [(1, f"q{i}", i, 1, 5, 7) for i in range(1, 400)]
        quoted = spark.createDataFrame(quotes, "scope long, id string, sent long, level int, hash long, chars long")
        written = spark.createDataFrame([(1, 5, i, f"w{i}") for i in (3, 10, 390)], "scope long, hash long, sent long, author string")
        found = {r.sent: r.by and r.by.id for r in quote_threads._last_author(quoted, written).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {i: next((f"w{w}" for w in (390, 10, 3) if w < i), None) for i in range(1, 400)}


def test_text_inside_a_wrapper_named_like_a_side_part():
    weights = {main_text.WORD: 1.0, main_text.LINK_WORD: -0.5, main_text.SIDE_WORD: -0.05, "tag other": -0.3}
    text = "<h1>Title</h1><p>The whole text of a page without an article element.</p>"
    beside = "<div class='newsletter'><p>Sign up here.</p></div><nav><a href=/>Home</a></nav>"
    for wrapper in ("form", "div class='elementor-widget'", "div class='search-page'"):  # made-up pages
        page = f"<body><{wrapper}>{text}{beside}</{wrapper.split()[0]}></body>"
        assert main_text.extract_main_text(page, weights) == "Title\n\nThe whole text of a page without an article element."
    comments = "<div class='comments'>" + "<p>I liked it very much indeed.</p>" * 9 + "</div>"
    assert main_text.extract_main_text(f"<body>{text}{comments}</body>", weights).endswith("without an article element.")


@pytest.mark.parametrize("piece", ["<a ", "<a b=\"", "<div class='x> ", "<", "<!", "<!--", "</", "<script>"])
def test_broken_markup_takes_linear_time(piece):
    start = time.monotonic()
    main_text.page_parts(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_best_run_equals_a_search_of_all_runs():
    rng = random.Random(11)
    weights = {main_text.WORD: 1.0, main_text.LINK_WORD: -0.7, main_text.SIDE_WORD: 0.0, "tag other": -1.3, "tag p": -0.9}
    for _ in range(200):
        parts = [f"w{i}" if rng.random() < 0.5 else rng.choice(["<p>", "<div>", "<a>x</a>"]) for i in range(rng.randint(1, 14))]
        found = main_text.page_parts(" ".join(parts))
        score = [weights.get(f"tag {t}", weights["tag other"]) if k == "tag" else weights[k] * len(t.split()) for k, t, _ in found]
        best = max(sum(score[a:b]) for a in range(len(score)) for b in range(a, len(score) + 1))
        words = main_text.extract_main_text(" ".join(parts), weights).split()
        runs = [(a, b) for a in range(len(score)) for b in range(a, len(score) + 1) if sum(score[a:b]) > best - 1e-9]
        assert words in [" ".join(t for k, t, _ in found[a:b] if k != "tag").split() for a, b in runs]
