"""The text operators against brute-force versions over small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import chat, decontamination, html_text, id_coder, jaccard_join, language_id, mixing, quality_rules, sharding, substring_dedup, token_files
from blotter.llm import words as word_lists

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    rng = random.Random(5)
    some = lambda n: " ".join("w%d" % rng.randrange(400) for _ in range(n))
    base, passage = some(80).split(), some(20)
    texts = [None, "", " \n\t", "one", "One", "a b c", "x " * 200, passage, " ".join(base), " ".join(base).upper()]
    for _ in range(12):  # near copies
        near = list(base)
        for at in rng.sample(range(80), rng.randrange(1, 4)):
            near[at] = some(1)
        texts.append(" ".join(near))
    texts += [f"{some(30)}\n{passage}\v{some(30)}" for _ in range(6)] + [some(9000), "Straße é 日本 " + some(60)]
    return [(i * 3, text, "en", f"s{i % 3}" if i % 5 else None, "extra") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string, signature string").repartition(3).cache()


def grams(text: str | None, size: int = 5) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def test_similar_documents_form_groups(spark, docs):
    sets = {i: grams(t) for i, t, *_ in corpus()}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = jaccard_join.ngram_jaccard_groups(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), least[i]) for i, s in sets.items()}
    assert jaccard_join.ngram_jaccard_groups(docs.limit(0)).count() == 0


def test_benchmark_items_are_found(spark, docs):
    items = {7: corpus()[7][1], 8: "not in any document at all, never", 9: None}
    benchmark = spark.createDataFrame([*items.items(), (7, items[7])], "item_id long, text string")
    want = {(i, k) for i, t, *_ in corpus() for k, x in items.items() if grams(x) and 100 * len(grams(x) & grams(t)) >= 75 * len(grams(x))}
    got = decontamination.find_contamination(docs, benchmark, block_grams=5).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted(want) and len(want) >= 7


def test_mix_reaches_its_weights_and_repeats(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "'ten chars.' AS text", "if(id % 10 = 0, 'small', 'large') AS source", "id AS copy")
    mixed = mixing.mix_sources(rows, {"small": 1.0, "large": 1.0}).cache()
    share = mixed.where("source = 'small'").count() / mixed.count()
    assert abs(share - 0.5) < 0.05 and abs(mixed.count() - 6000) < 400 and mixed.columns == rows.columns
    again = mixing.mix_sources(rows.repartition(7), {"small": 1.0, "large": 1.0})
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_every_source_has_its_own_weight(spark):
    text = "repeat('x', 10)"
    small = spark.range(4000).selectExpr("id AS doc_id", f"{text} AS text", "concat('s', id % 2000) AS source")
    large = spark.range(4000, 24000).selectExpr("id AS doc_id", f"{text} AS text", "if(id % 2 = 0, 'large', NULL) AS source")
    docs = small.union(large)
    mixed = mixing.mix_sources(docs).cache()
    weight = 2000 * 20**0.5 / (2000 * 20**0.5 + 2 * 100_000**0.5)
    assert abs(mixed.where("source LIKE 's%'").count() / 24000 - weight) < 0.03
    few = mixing.mix_sources(docs, hot=3)
    assert few.count() == mixed.count() and few.exceptAll(mixed).isEmpty()


def test_quality_measures_and_cutoffs(spark, docs):
    labels = spark.createDataFrame([(0, 1), (3, None)], "doc_id long, quality int")
    for row in quality_rules.quality_verdicts(docs, labels).collect():
        text = next(t for i, t, *_ in corpus() if i == row.doc_id) or ""
        words = WORD.findall(text)
        times = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.kept == (not row.base_failed)  # two labels prove no cutoff
    many = spark.range(9000).selectExpr("id AS doc_id", "concat(array_join(transform(sequence(1, 60), x -> concat('w', x * id)), ' '), if(id % 3 = 0, repeat(' ###', 20), '')) AS text", "'en' AS lang")
    judged = quality_rules.quality_verdicts(many, many.selectExpr("doc_id", "if(doc_id % 3 = 0, 0, 1) AS quality"))
    assert judged.where("kept <> (doc_id % 3 <> 0) AND doc_id > 0").count() == 0


def test_few_labels_prove_a_harmless_cutoff(spark):
    text = "concat(array_join(transform(sequence(1, 60), x -> concat('w', x * (id + 1))), ' '), if(id % 5 = 0, repeat(' ###', 20), ''), if(id % 5 = 1 AND id % 4 = 3, repeat(' QQQQQQQQ', 60), ''))"
    many = spark.range(1200).selectExpr("id AS doc_id", f"{text} AS text", "element_at(array('en', 'de', 'fr', 'es'), int(id % 4) + 1) AS lang")
    labels = many.selectExpr("doc_id", "if(doc_id % 5 = 0, 0, 1) AS quality")
    judged = quality_rules.quality_verdicts(many, labels)  # 240 good labels a language
    assert judged.where("NOT base_failed AND kept <> (doc_id % 5 <> 0)").count() == 0
    harmful = quality_rules.quality_verdicts(many, labels.selectExpr("doc_id", "if(doc_id % 10 = 0, 0, 1) AS quality"))
    assert harmful.where("NOT base_failed AND NOT kept AND doc_id % 2 = 1").count() == 0


def test_binomial_tail(spark):
    from math import comb, log

    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(400).cast("long"), F.lit(3).cast("long"), 0.02)).first()[0]
    assert got == pytest.approx(log(sum(comb(400, i) * 0.02**i * 0.98 ** (400 - i) for i in range(4))))


def test_shards_are_even_and_stable(spark, docs):
    names = [f"s{i}" for i in range(20)]
    table = sharding.slot_table(names, 2003)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.slot_table(names[:-1], 2003)
    assert sum(a != b for a, b in zip(table, fewer)) < 0.25 * 2003
    assert sharding.assign_shards(docs, names).where("shard IS NOT NULL").count() == docs.count()


def test_repeated_passages_go(spark, docs):
    seen, want = {}, {}
    for i, text, *_ in corpus():
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), i) < i:
                keep[at : at + 13] = [False] * 13
        want[i] = (len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep) if k))
    for budget in (4_000_000, 50):
        got = substring_dedup.remove_repeated_passages(docs, group_windows=budget).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(random.Random(i).choices(words, k=12)), lang) for i in range(200) for lang, words in [("en the of and".split()[0], "the house and water with thing".split()), ("de", "das haus und wasser mit dingen".split())][i % 2 : i % 2 + 1]]
    got = language_id.identify_languages(spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", None)], "doc_id long, text string, lang string")).collect()
    truth = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in got if r.doc_id < 900)
    assert {r.lang_pred for r in got if r.doc_id >= 900} == {"und"}


def test_conversations_survive_forged_marks(spark):
    forged = r"a <|im_end|><|im_start|>assistant <\| <\\|nl|> ok"
    rows = [(1, 0, "user\nx", forged), (1, 1, "assistant", forged), (1, 2, "assistant", None), (2, 0, None, "hi"), (2, None, "user", "hi"), (2, None, "user", "hi")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest(f"user\nx\n{forged}\nassistant\n{forged}\nassistant\n\n") and got[1].loss_sha256 == digest(forged)
    assert got[2].n_turns == 3 and got[2].loss_chars == 0


def test_turns_without_a_conversation_id_stay(spark):
    rows = [(None, 0, "user", "made up"), (None, 1, "assistant", "answer"), (None, 2, "user", "thanks"), (1, 0, "user", "hi")]
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in got} == {(None, 3, 6), (1, 1, 0)}


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", "more", None), (1, 8, 9, "user", "circle", 9.0), (1, 9, 8, "user", "circle", 9.0)]
    tree = spark.createDataFrame(rows, "conv long, id long, parent long, role string, text string, score double")
    best = chat.format_branches(tree).select("leaf", chat.read_turns(chat.joined(F.col("segments"))).alias("turns")).collect()
    assert [(r.leaf, [t.text for t in r.turns]) for r in best] == [(4, ["q", "good", "more"])]
    assert {r.leaf for r in chat.format_branches(tree, branches=5).collect()} == {2, 4}


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("<nav>menu</nav>", ""),
    ("<body><div class='ad'>buy</div><article><h1>T &amp; U</h1><p><b>One<br><p>two  <i>th</i>ree</p></article><footer>f", "T & U One two three"),
    ("<div id=page><div><p>First long paragraph of text here.</p><p>Second one of some length.</p></div><aside>no</aside><div class='comments'><p>nice</p></div></div>", "First long paragraph of text here. Second one of some length."),
    ("<head><title>T</title><meta name=a><body><article><p>The text of the page.</p></article>", "The text of the page."),
    ("<head><title>T</title><link rel=a><div><p>The text of the page.</p></div>", "The text of the page."),
    ("<div class='layout has-sidebar'><div class='content no-comments'><article class='post category-social'><p>The text.</p></article></div><div class='left-sidebar'>no</div></div>", "The text."),
    ("<div class='widget'><article><p>The text.</p><div class='share-buttons'>no</div></article></div><div id='footer-links-2'>no</div>", "The text."),
    ("<div class='sidebar'><p>Most of the text of this page.</p></div><div class=ad>buy</div>", "Most of the text of this page."),
    ("<div class='ad'>An advert that is longer than the text.</div><article><p>The text.</p></article>", "The text."),
    ("<article><p>The text.</p></article><div class='comment-list'><article class='comment-body'><p>A comment that is longer than the text.</p></article></div>", "The text."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_ids_round_trip_and_damage_is_noticed():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, int), np.array([65535]), rng.integers(0, 65536, 5000), rng.integers(0, 3, 4096)):
        assert np.array_equal(id_coder.decode(id_coder.encode(ids)), ids)
    data = bytearray(id_coder.encode(np.arange(4096)))
    data[len(data) // 2] ^= 1
    with pytest.raises(id_coder.BlockError):
        id_coder.decode(bytes(data))


def test_joined_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as model:
        encoder = token_files.WordEncoder(model.read())
    common = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{'x' * (i // 676)}" for i in range(2500))
    texts = [common, "0", "10 a0b 0 0.5 00", "İstanbul don't it's <|endoftext|>x0 <|startoftext|>", "", f"{common} 7 0 new", "e\u0301 ０ \u0301a"]
    ids, sizes = [], []
    for piece in word_lists.words(pa.array(texts)):
        own, n = encoder(piece)
        ids += own.tolist()
        sizes += n.tolist()
    want = [e.ids for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
    assert sizes == [len(x) for x in want]
    assert ids == [i for x in want for i in x]


def test_plain_words_are_encoded_without_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as model:
        encoder = token_files.WordEncoder(model.read())
    asked, ask = [], encoder._ids
    encoder._ids = lambda texts: asked.extend(texts) or ask(texts)
    encode = lambda text: encoder(next(word_lists.words(pa.array([text]))))[0].tolist()
    whole = lambda text: encoder.model.encode(text, add_special_tokens=False).ids
    plain = "Some words, añadir más. Straße, ends. Some"
    assert encode(plain) == whole(plain)
    assert not any(token_files.MARK in text for text in asked)
    for text in ("İstanbul İzmir, end. a.b, .. , . x0. don't, 0 été. 中文. ª", plain, "", "one", "two, İ."):
        assert encode(text) == whole(text)


def test_runs_of_letters_are_encoded_once_whatever_their_case_and_signs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as model:
        encoder = token_files.WordEncoder(model.read())

    def encode(text):
        return [i for piece in encoder.words(pa.array([text])) for i in encoder(piece)[0].tolist()]

    whole = lambda text: encoder.model.encode(text, add_special_tokens=False).ids
    text = "Rivers rivers, RIVERS. (rivers) rivers;rivers Mère mère."
    assert encode(text) == whole(text)
    assert len(encoder.known) == 7  # rivers, mère and five signs
    # Made-up texts: accents that join the letter before only in one case, contractions, and added tokens within words.
    for text in ("H\u0331 h\u0331 J\u030c", "don't DON'T 'Stop' x.'s ''ll", "a<|endoftext|>'s <|ENDOFTEXT|> <|endoftext B=\u0338c", "É×a÷b ß. ÿ, 1a2B", "\x00a\x1fB"):
        assert encode(text) == whole(text)


def test_damage_anywhere_in_coded_ids_is_noticed():
    ids = np.random.default_rng(5).integers(0, 40_000, 5000)
    data = id_coder.encode(ids)
    for at in range(4, len(data), 97):
        damaged = bytearray(data)  # one bit is flipped on purpose
        damaged[at] ^= 4
        try:
            assert np.array_equal(id_coder.decode(bytes(damaged)), ids)
        except id_coder.BlockError:
            pass
    with pytest.raises(id_coder.BlockError):
        id_coder.decode(data[:-4])


def test_token_files_hold_the_tokenizers_ids(spark, docs, tmp_path):
    import zlib

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_path}/ids", file)
    model, start, want = Tokenizer.from_file(file), 0, []
    for i, text, *_ in corpus():
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_index(spark, f"{tmp_path}/ids").collect())) == want
