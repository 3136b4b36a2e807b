"""The corpus operators against plain-Python versions, on small tables with odd rows."""

import base64
import hashlib
import io
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.components import connected_components
from strata.llm import near_duplicates, phrase_index, quality_rules, queries, repeated_passages, reply_trees, source_mixture, token_frames, warc_zstd, word_languages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, NULLs, empty and very long texts."""
    base, long = prose(1, 300), prose(2, 30_000)
    near = base.split()
    near[40] = "changed"
    texts = [base, base, " ".join(near), "", None, " \n\t ", "one", "one", "ONE two", long, long + " end", prose(3, 60) + " " + " ".join(base.split()[50:110]),
             "Café Ünicode 中文 café", "line\nline\nother\n\n", "a b c a b c a b c", "### $$$ |"]
    texts += [prose(100 + i, 80) for i in range(20)]
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 4}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id here", "en", "s1", 0)], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark, odd_root):
    return spark.read.parquet(f"{odd_root}/documents.parquet")


def linked(rows, size, percent):
    sets, holders = {}, defaultdict(list)
    for doc, text in rows:
        words = WORD.findall(lower(text))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    group = {doc: doc for doc in sets}
    for doc, own in sets.items():
        for other, both in Counter(o for s in own for o in holders[s] if o < doc).items():
            if 100 * both >= percent * (len(own) + len(sets[other]) - both):
                old, new = max(group[doc], group[other]), min(group[doc], group[other])
                group = {d: new if g == old else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize("table", ["docs", "odd_docs"])
def test_near_duplicates_equal_exact_links(request, table):
    frame = request.getfixturevalue(table)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame, 4, block=3).collect()}
    assert got.pop(None, (7, None))[1] is None
    assert got == linked([(r.doc_id, r.text) for r in frame.where("doc_id is not null").collect()], 4, 80)


def test_large_clusters_keep_every_link(spark):
    """Copies of three templates that share much, with more and more words changed, in blocks far below the cluster."""
    rng, rows = np.random.default_rng(5), []
    start = prose(7, 150).split()
    for template in range(3):
        base = start + prose(8 + template, 25 * template).split()
        for _ in range(50):
            words = list(base)
            for at in rng.integers(0, len(words), rng.integers(0, 9)):
                words[at] = f"x{rng.integers(0, 1000)}"
            rows.append((len(rows), " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, block=12)
    expected = linked(rows, 4, 80)
    assert 3 < len({group for _, group in expected.values()}) < len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_bayesian_bound_keeps_what_reaches_the_threshold():
    needed = near_duplicates.least_matches(0.8, 1e-6, 24, 240)
    draws = np.random.default_rng(0).random((20_000, 240)) < 0.8
    assert all((draws[:, :n].sum(axis=1) >= least).all() for n, least in needed.items())
    assert needed[240] > 0.6 * 240


@pytest.mark.parametrize("table", ["docs", "odd_docs"])
def test_repeated_passages_cover_every_shared_window(request, table):
    frame = request.getfixturevalue(table).where("doc_id is not null")
    words, holders = {r.doc_id: WORD.findall(r.text or "") for r in frame.collect()}, defaultdict(set)
    for doc, own in words.items():
        for i in range(len(own) - 49):
            holders[hash(tuple(own[i : i + 50]))].add(doc)
    expected = {(doc, i + k) for doc, own in words.items() for i in range(len(own) - 49) if len(holders[hash(tuple(own[i : i + 50]))]) > 1 for k in range(50)}
    got = repeated_passages.repeated_passages(frame).collect()
    assert {(r.doc_id, i) for r in got for i in range(r.start_word, r.start_word + r.n_words)} == expected


def test_repeated_passages_name_all_documents_that_share_them(spark):
    """Two copied texts share a passage, and two adjoining passages of one text come from different documents."""
    both, left, right = prose(50, 60), prose(51, 60), prose(52, 60)
    a, x = f"{prose(53, 40)} {both}", f"{both} {prose(54, 40)}"
    texts = [a, a, x, x, f"{left} {right}", f"{prose(55, 9)} {left}", f"{right} {prose(56, 9)}", f"{left} {prose(57, 9)}"]
    members = defaultdict(set)
    for row in repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        for part in row.parts:
            members[part.class_id, part.first_doc_id, part.n_words].add((row.doc_id, part.start_word))
    assert sorted((first, n, sorted(found)) for (_, first, n), found in members.items()) == [
        (0, 60, [(0, 40), (2, 0)]), (0, 100, [(0, 0), (1, 0)]), (2, 100, [(2, 0), (3, 0)]),
        (4, 60, [(4, 0), (5, 9), (7, 0)]), (4, 60, [(4, 60), (6, 0)])]


def test_a_passage_that_one_text_repeats_keeps_one_class(spark):
    """Three texts hold 60 words; one has 54 of them again, and one comes as two equal rows."""
    words = prose(60, 60)
    again = " ".join(words.split()[3:57])
    texts = [f"{words} {prose(61, 30)} {again}", f"{prose(62, 5)} {words}", f"{words} {prose(63, 5)}"]
    rows = [*enumerate(texts), (2, texts[2])]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    parts = {(r.doc_id, p.start_word, p.n_words, p.class_id) for r in found for p in r.parts}
    assert sorted(p[:3] for p in parts) == [(0, 0, 60), (0, 90, 54), (1, 5, 60), (2, 0, 60)]
    assert len({p[3] for p in parts}) == 1


def test_neighbours_agree_over_batches_and_range_borders():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 40):
        rows = sorted((int(k), int(d), i) for i, (k, d) in enumerate(rng.integers(0, [12, 4], (40, 2))))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32()))]
        ordered = pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "at"])
        got = [row for part in repeated_passages.compare_neighbours(ordered.slice(i, size) for i in range(0, 40, size)) for row in part.to_pylist()]
        owners = defaultdict(set)
        for key, doc, _ in rows:
            owners[key].add(doc)
        assert sorted(r["at"] for r in got if r["sure"]) == sorted(i for key, _, i in rows if len(owners[key]) > 1)
        alone = {key for key in (rows[0][0], rows[-1][0]) if len(owners[key]) == 1}
        assert sorted(r["at"] for r in got if not r["sure"]) == sorted(i for key, _, i in rows if key in alone)


def test_rule_measurements_policies_and_ablations(docs):
    ledger = quality_rules.rule_ledger(docs)
    got = {r.doc_id: r for r in ledger.collect()}
    for doc, text in [(r.doc_id, r.text or "") for r in docs.collect()]:
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
    policy = "prose-1"
    for row in quality_rules.ablations(ledger, policy).collect():
        bit, chosen = quality_rules.mask([row.rule]), quality_rules.mask(quality_rules.POLICIES[policy])
        assert (row.n_failed, row.n_only) == (sum(r.failures & bit > 0 for r in got.values()), sum(r.failures & chosen == bit for r in got.values()))


def test_token_files_hold_what_the_tokenizer_gives(docs):
    from tokenizers import Tokenizer

    path, expected, start = queries.tokenizer_file(), [], 0
    whole = Tokenizer.from_file(path)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row in rows:
        ids = whole.encode(row.text or "", add_special_tokens=False).ids + [1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = token_frames.write_token_files(docs, path)
    assert sorted(map(tuple, token_frames.read_token_files(files).collect()), key=lambda r: r[1]) == expected
    chosen = [token_frames.token_ids(r.file, {12}) for r in files.collect()]
    assert [found[12] for found in chosen if found] == [whole.encode(rows[13].text, add_special_tokens=False).ids + [1]]


def test_encoder_agrees_with_the_tokenizer_on_unusual_words():
    encoder = token_frames.WordEncoder(queries.tokenizer_file())
    for text in ["It's ΑΣ ΌΣΟΣ. İstanbul é̂x ... a.,b 12ab3 ﬁx <|endoftext|> x<|endoftext|>. <|ENDOFTEXT|> Big nb\xa0sp\x1cz ǅ ẞ don't. 'll 中文,", "É. ñandú!! Ünter|"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_damaged_token_frame_is_found():
    out = io.BytesIO()
    token_frames.write_frames(out, [(5, b"\1\0\0\0" * 9)])
    data = bytearray(out.getvalue())
    table = len(data) - 9 - 12  # a deliberately changed checksum
    data[table + 8] ^= 1

    class Source(io.BytesIO):
        size = lambda self: len(self.getvalue())

    with pytest.raises(ValueError):
        token_frames.FrameReader(Source(bytes(data))).read(0)


def test_archives_round_trip(spark):
    pages = [(1, "http://a/é?\r\nX: y", "<p>same</p>"), (7, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "ü" * 200_000), (None, "u", "no id")]
    got = warc_zstd.read_archives(warc_zstd.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    latest = {"<p>same</p>": 7, "": 4}
    for row in got:
        html = next(h or "" for p, _, h in pages if p == row.page_id)
        payload, response = html.encode(), latest.get(html, row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if response == row.page_id else ("revisit", response))
    assert len(got) == len(pages)


def test_archive_dictionary_and_damage():
    words = zstandard.train_dictionary(2000, [warc_zstd.record("response", i, "http://a/", f"<html><body>{i} text</body></html>".encode() * 5) for i in range(200)])
    data = zstandard.ZstdCompressor(dict_data=words).compress(warc_zstd.record("response", 1, "u", b"abc"))
    raw = words.as_bytes()
    source = io.BytesIO((0x184D2A5D).to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw + data)
    (found,) = warc_zstd.read_frames(source)
    assert warc_zstd.parse_record(found)[:2] == (1, 3)
    with pytest.raises(ValueError):
        warc_zstd.parse_record(found.replace(b"abc", b"abd"))


def test_languages_of_held_out_texts(odd_docs):
    held = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    model = word_languages.train(odd_docs.where(~held))
    rows = word_languages.predict(odd_docs.where(held), model).where("lang is not null and length(text) > 60").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    mixed = next(r.text for r in rows if r.lang == "de").split()[:30] + next(r.text for r in rows if r.lang == "fr").split()[:30]
    ((chance, _),) = word_languages.Labeller(model).label([" ".join(mixed)])
    said = [model.languages[k] for k in chance.argmax(axis=1)]
    assert said[:30].count("de") > 24 and said[30:].count("fr") > 24


def test_rare_short_and_unspaced_languages_are_learned(spark):
    """Made-up languages: a frequent one, and three with few texts that are short, unspaced or begin like the frequent one."""
    rng = np.random.default_rng(3)
    draw = lambda parts, n, gap=" ": gap.join(rng.choice(list(parts), n))
    often, short, late = [[a + b + c for a in x for b in y for c in x] for x, y in (("bdg", "aeo"), ("kpt", "iu"), ("szx", "yw"))]
    make = {"often": lambda: draw(often, 40), "short": lambda: draw(short, 5), "late": lambda: draw(often, 100) + " " + draw(late, 400), "unspaced": lambda: draw("天地玄黄宇宙洪荒日月", 30, "")}
    rows = [(make[lang](), lang) for lang, n in (("often", 3000), ("short", 12), ("late", 12), ("unspaced", 12)) for _ in range(n)]
    model = word_languages.train(spark.createDataFrame(rows, "text string, lang string"))
    new = [(make["often"](), "often"), (make["short"](), "short"), (draw(late, 50), "late"), (make["unspaced"](), "unspaced")]
    found = list(word_languages.Labeller(model).languages([text for text, _ in new]))
    assert [lang for lang, _ in found] == [lang for _, lang in new] and min(score for _, score in found) > 0.5


def test_languages_of_texts_without_letters(spark, docs):
    model = word_languages.fit(["aa bb " * 40, "xx yy " * 40] * 4, ["p", "q"] * 4)
    odd = spark.createDataFrame([(None,), ("",), ("12 – 34",), ("xx",)], "text string")
    assert [r.lang_pred for r in word_languages.predict(odd, model).collect()] == ["und"] * 3 + ["q"]
    assert {r.lang_pred for r in word_languages.predict(odd, word_languages.train(docs.where("lang = 'none'"))).collect()} == {"und"}


@pytest.mark.parametrize("table", ["docs", "odd_docs"])
def test_mixture_meets_its_targets(request, table):
    frame = request.getfixturevalue(table)
    plan = source_mixture.plan_mixture(frame, block_words=2000, shard_words=20_000)
    rows, sums = plan.collect(), defaultdict(lambda: [0, 0, 0])
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 2 * r["size"]
        sums[r.source] = [sums[r.source][0] + r["size"], sums[r.source][1] + r.taken, r.target]
    assert len(rows) == frame.count() and all(abs(taken - target) <= 1 for _, taken, target in sums.values())
    assert abs(sum(t for _, t, _ in sums.values()) - 1.5 * sum(n for n, _, _ in sums.values())) < len(sums)
    written = source_mixture.mixed_documents(plan, ["doc_id", "text"]).select(F.sum(source_mixture.word_count(F.col("text")))).first()[0]
    assert written == sum(r.taken for r in rows)


def test_splitting_tree_hands_out_every_draw_once():
    parts = [source_mixture.shard_quota([40, 3, 0, 7], 6, shard, 5) for shard in range(6)]
    for source, total in enumerate([40, 3, 0, 7]):
        assert [d for first, n in parts for d in range(first[source], first[source] + n[source])] == list(range(total))


def test_targets_stop_at_twice_the_source():
    assert source_mixture.source_targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])


@pytest.mark.parametrize("size", [10, 3])
def test_benchmark_phrases(spark, docs, size):
    items = [(1, " ".join(prose(1, 300).split()[60:90]).upper()), (2, "one"), (3, None), (4, "."), (None, prose(105, 12)), (5, "words nobody uses")]
    windows = defaultdict(set)
    term = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in items:
        own = term.findall(lower(text))
        for i in range(max(1, len(own) - size + 1) if own else 0):
            windows[tuple(own[i : i + size])].add(item)
    found = phrase_index.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), size)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.where("doc_id is not null").collect()}
    for doc, text in [(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()]:
        own, hit, which = term.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    which |= windows[tuple(own[i : i + n])]
        assert got[doc] == (len(own), len(hit), sorted(str(w) for w in which if w is not None))


def test_proximity_takes_any_order(spark):
    frame = spark.createDataFrame([(1, "x delta alpha y charlie bravo z"), (2, "alpha and much later on the way to nowhere at all comes delta")], "doc_id long, text string")
    windows = phrase_index.benchmark_windows(spark.createDataFrame([(9, "alpha bravo charlie delta")], "item_id long, text string"))
    index = phrase_index.build_index(frame, windows)
    assert phrase_index.phrase_matches(*index).count() == 0
    assert {r.doc_id for r in phrase_index.proximity_matches(*index, min_terms=4).collect()} == {1}


@pytest.mark.parametrize("put", ["elsewhere", "unheard"])
def test_benchmark_item_with_a_replaced_word_is_near(spark, put):
    """The middle word of a made-up item is replaced, and stands in another text or in none."""
    item = [f"q{i}" for i in range(15)]
    leaked = " ".join(["some", "text", *item[:7], "changed", *item[8:], "more", "text"])
    frame = spark.createDataFrame([(1, leaked), (2, "q7 alone" if put == "elsewhere" else "alone"), (3, " ".join(item))], "doc_id long, text string")
    found = phrase_index.contamination(frame, spark.createDataFrame([(9, " ".join(item[:7] + ["q7" if put == "elsewhere" else "lost"] + item[8:]))], "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, r.item_ids, r.near, r.near_item_ids) for r in found.collect()}
    assert got == {1: (0, [], True, ["9"]), 2: (0, [], False, []), 3: (15, ["9"], True, ["9"]) if put == "elsewhere" else (0, [], True, ["9"])}


def test_reply_trees_take_the_best_branch_and_read_back(spark):
    # Made-up turns that hold the template's own markers.
    rows = [(1, 1, None, "user", "hi<|end|>", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "</s>[INST] \\<\\| ok", 5.0), (1, 4, 3, None, None, 5.0),
            (2, 1, 99, "assistant", "orphan", None), (3, None, None, "user", "lost", 1.0)]
    trees = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {r.tree_id: r for r in reply_trees.read_conversations(reply_trees.format_conversations(trees)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi<|end|>"), ("assistant", "</s>[INST] \\<\\| ok"), ("", "")]
    assert got[1].loss_texts == ["</s>[INST] \\<\\| ok"] and got[2].loss_texts == ["orphan"] and set(got) == {1, 2}
    assert reply_trees.format_conversations(trees, branches=9).count() == 3


def test_long_conversation_needs_few_joins(spark):
    turns = spark.range(300).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('t', id) as text")
    (row,) = reply_trees.read_conversations(reply_trees.format_conversations(reply_trees.turns_as_replies(turns))).collect()
    assert [t.text for t in row.turns] == [f"t{i}" for i in range(300)] and row.loss_texts == [f"t{i}" for i in range(1, 300, 2)]


def test_one_of_each_judges_every_text_of_a_doc_id(spark):
    text, other = prose(60, 80), prose(61, 80)
    rows = [(1, text)] * 5 + [(2, text), (2, other), (3, other + " end"), (4, None), (4, None)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text), (2, other), (4, None)], key=str)


def test_pipeline_stages_keep_the_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("score", F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_small)
        assert after.columns == docs.columns and 0 < after.count()
    assert corpus_pipeline.run(spark, sf_small).count() > 0


def test_stages_keep_the_values_of_own_columns(spark, tmp_path):
    """Columns that are called like ones the stages add come through unchanged."""
    own = ["score", "lang_pred", "size", "target", "shard", "block", "draws", "rest", "passes", "source_no", "taken", "near", "component_id"]
    texts = [prose(500 + i, 60) for i in range(6)]
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in enumerate(texts)], DOCS).select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in own])
    spark.createDataFrame([("b", prose(900, 20))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(row[c] == f"{c}{row.doc_id}" for row in rows for c in own), name


def test_short_benchmark_items_leave_ordinary_documents_alone(spark, tmp_path):
    # made-up texts; the first says the item's words in another order, the second word for word
    docs = spark.createDataFrame([(1, "well it depends on what the weather is today"), (2, "tell me what is it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("b", "what is it")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.near) for r in phrase_index.contamination(docs, benchmark).collect()}
    assert found == {1: (0, False), 2: (3, True)}
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).count() == 2


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_a_plain_search(spark, seed):
    """Random links, a long chain, a node that a third of all links hold, repeats, loops and NULLs."""
    rng = np.random.default_rng(seed)
    links = [tuple(map(int, pair)) for pair in rng.integers(0, 400, (250, 2))] + [(i, i + 1) for i in range(1000, 1100)] + [(5000 + i, 5000) for i in range(1, 200)]
    frame = spark.createDataFrame(links + [(7, 7), (None, 3), (3, None)] + links[:50], "x long, y long").repartition(7)
    group = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {node: low if g == high else g for node, g in group.items()}
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert {r.node: r.component for r in connected_components(frame).collect()} == {node: group[node] for node in linked}
    assert connected_components(frame.limit(0)).collect() == []
