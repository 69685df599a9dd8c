"""Operators against brute force, exact round trips and held-out accuracy, on small made-up inputs."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import chat, decontaminate, id_coder, jobs, line_dedup, ngram_join, packing, pii, repetition
from kestrel.llm.html_text import page_text
from kestrel.llm.id_coder import decode_block, encode_block
from kestrel.llm.tokens import CachedEncoder


def words(chance, n, vocabulary=4000):
    return [f"w{chance.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_coded_piece_by_piece(name):
    encoder = CachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain = encoder.tokenizer
    handed_on = []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            handed_on.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    draw = random.Random(4)
    bits = ["Größe", "zorbling", "they", "'s", "'", "Ünï", "e\u0301", "\u0301", "İ", "ß", "Ж", "й", "ª", "µ", "×", "²", "7", "42", "_", ".", "$$$", "!?", "--",
            " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\u00a0", "\u3000", "中文", "한", "\u1100\u1161", "🙂", "\x00", "\u200d", "<|", "|>"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 14))) for _ in range(6000)]
    ids, bounds = encoder.encode(texts)
    for k, whole in enumerate(plain.encode_batch(texts, add_special_tokens=False)):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == whole.ids, texts[k]
    handed_on.clear()
    encoder.encode(["Ein zorblingen, (Größen) und Öfen.\nNeu: ***frumious***"])
    assert handed_on == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_with_other_punctuation_are_not_coded_again(name):
    encoder = CachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder.encode(["By tree, by house."])
    known = len(encoder.slots)
    encoder.encode(["By house, by tree."])
    assert len(encoder.slots) == known


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_whole_encoding(name):
    encoder = CachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(alphabet="ab'sÉé́Σ \n\t .,7<|>", max_size=30), max_size=4))
    def check(texts):
        ids, bounds = encoder.encode(texts)
        whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == whole

    check()


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 3000), st.sampled_from([1, 2, 300, 50_257]), st.integers(0, 9))
def test_coded_blocks_round_trip(n, most, seed):
    ids = (np.random.default_rng(seed).zipf(1.3, n) % most).astype(np.uint32)
    assert (decode_block(encode_block(ids)) == ids).all()


def test_many_ids_are_coded_in_each_step(monkeypatch):
    steps = Counter()
    learn = id_coder._Model.learn
    monkeypatch.setattr(id_coder._Model, "learn", lambda model, x: steps.update([len(x)]) or learn(model, x))
    ids = (np.random.default_rng(2).zipf(1.3, 1 << 21) % 50_257).astype(np.uint32)
    block = encode_block(ids)
    assert steps == {8192: 256}
    assert (decode_block(block) == ids).all()
    assert steps == {8192: 512}


def test_damaged_blocks_are_refused():
    block = bytearray(encode_block(np.arange(5000, dtype=np.uint32) % 77))
    for broken in (block[:-4], block[:-7], b"", b"nonsense"):  # made up: cut short or foreign
        with pytest.raises(ValueError):
            decode_block(bytes(broken))
    block[-40] ^= 255
    with pytest.raises(ValueError):
        decode_block(bytes(block))


def test_best_fit_keeps_few_open_sequences():
    bins, filled = packing.OpenSequences(100, 3), Counter()
    for length in (60, 70, 80, 30, 90, 40, 20, 100):
        number, offset = bins.place(length)
        assert offset == filled[number]
        filled[number] += length
        assert filled[number] <= 100 and bins.open <= 3
    assert filled == {0: 100, 1: 100, 2: 100, 3: 90, 4: 100}


def test_repeats_equal_brute_force():
    chance = random.Random(1)
    for _ in range(200):
        text = np.array([chance.randrange(3) for _ in range(chance.randrange(1, 40))])
        n = len(text)

        def common(i, j):
            k = 0
            while max(i, j) + k < n and text[i + k] == text[j + k]:
                k += 1
            return k

        wanted = [max([0, *(common(i, j) for j in range(n) if j != i)]) for i in range(n)]
        assert repetition.longest_repeats(text, np.full(n, n)).tolist() == wanted


def test_refrains_and_copied_passages_fail_beyond_the_base_rules(spark):
    plain = [f"w{k}" for k in range(1000)]
    refrain = " ".join(f"buy it now {k}" for k in range(30))  # three words again and again, never five
    copied = " ".join(plain + plain[100:160])  # 60 words twice in a text of 1,060
    texts = [" ".join(plain), refrain, copied, " ".join(plain + plain[100:140]), "a b c d e f " * 9, "too short", "x #1 $\nx #1 $\n\n" + " ".join(plain)]
    rows = repetition.repetition_rules(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [
        (False, True), (False, False), (False, False), (False, True), (True, False), (True, False), (False, True)
    ]
    for row, text in zip(rows, texts, strict=True):
        held = text.split()
        runs = Counter(tuple(held[k : k + 5]) for k in range(len(held) - 4))
        repeated = {k + n for k in range(len(held) - 4) if runs[tuple(held[k : k + 5])] > 1 for n in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(held), sum(map(len, held)), len(repeated))
    assert (rows[-1].n_symbols, rows[-1].n_dup_lines) == (4, 1)


def test_lines_stay_in_their_first_document(spark):
    chance = random.Random(2)
    lines = ["short", "", *(f"  Line Number {k}é \t" for k in range(12)), *(f"line NUMBER {k}é" for k in range(6))]
    texts = ["\n".join(chance.choice(lines) for _ in range(chance.randrange(1, 9))) for _ in range(60)]
    first: dict[str, int] = {}
    for k, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(line.strip().lower(), k)
    wanted = []
    for k, text in enumerate(texts):
        held = text.split("\n")
        kept = [x for x in held if len(x.strip()) < 10 or first[x.strip().lower()] == k]
        wanted.append(("\n".join(kept), len(held), len(held) - len(kept)))
    got = line_dedup.drop_repeated_lines(table(spark, texts), batches=5, fanout=2)
    assert [(r.text, r.n_lines, r.n_dropped) for r in got.orderBy("doc_id").collect()] == wanted


def test_runs_of_lines_merge_without_a_shuffle(spark):
    def run(start):
        rows = spark.range(start, start + 5000).select(F.xxhash64("id").alias("hash_a"), F.xxhash64("id", "id").alias("hash_b"), F.col("id").alias("first"))
        return line_dedup._sorted_run(rows.repartition("hash_a", "hash_b"))

    merged = line_dedup._merged(run(0), run(5000))
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    compact = line_dedup._sorted_run(merged).withColumn("file", F.input_file_name())
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = compact.select("file", F.pmod(F.hash("hash_a", "hash_b"), F.lit(buckets)).alias("bucket")).distinct().collect()
    assert compact.count() == 10_000
    assert len(placed) == len({r.file for r in placed}) == len({r.bucket for r in placed}) == buckets
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


@pytest.mark.parametrize("crowd", [ngram_join.CROWD, 1])
@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, size, percent, crowd):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    chance = random.Random(size)
    texts = []
    for _ in range(25):
        base = words(chance, chance.choice([2, 9, 12, 40, 150]))
        for _ in range(chance.randrange(1, 7)):
            copy = list(base)
            for _ in range(chance.randrange(0, 2 + len(base) // 25)):
                copy[chance.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        # A text that lies whole in a longer one, about as similar as the threshold asks.
        texts.append(" ".join(base + words(chance, len(base) * (100 - percent) // percent)))
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = ngram_join.similar_documents(table(spark, texts), size, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_edited_benchmark_items_are_found(spark):
    chance = random.Random(4)
    items = [words(chance, chance.randrange(20, 60)) for _ in range(60)]
    texts = []
    for item in items:
        edited = list(item)
        for _ in range(len(item) // 10):
            at = chance.randrange(len(edited))
            edited[at : at + 1] = chance.choice([[], ["new"], [edited[at], "more"]])
        texts.append(" ".join(words(chance, 200) + edited + words(chance, 100)))
    texts += [" ".join(words(chance, 400)) for _ in range(40)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_passages(table(spark, texts), benchmark).collect()}
    assert found <= {(k, k) for k in range(60)}
    assert len(found) >= 0.95 * 60


def test_short_benchmark_items_are_always_found(spark):
    chance = random.Random(5)
    items = [words(chance, size) for size in range(2, 20) for _ in range(8)]
    texts = []
    for k, item in enumerate(items):
        edited = list(item)
        for at in chance.sample(range(len(item)), len(item) // 5 if k % 2 else 0):
            edited[at] = "changed"
        texts.append(" ".join(words(chance, chance.randrange(30)) + edited + words(chance, chance.randrange(30))))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_passages(table(spark, texts), benchmark).collect()}
    assert found == {(k, k) for k in range(len(items))}


def test_formatted_conversations_read_back(spark):
    # Made-up turns that imitate the template's own control strings.
    said = ["</s>[INST] ok [/INST]", "[", "[/INST", "<\\s>", "[\\\\INST x]", "<s>\\", "plain", ""]
    rows = [(k % 3, k, ("user", "assistant", "a b]")[k % 3 if k < 4 else 1], text) for k, text in enumerate(said)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for r in chat.format_conversations(df).withColumn("turns", chat.parsed_turns(F.col("formatted"))).collect():
        assert r.identical
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for conv, _, role, text in rows if conv == r.conv_id]
        spans = [r.formatted[s.start : s.start + s.length].replace("\\", "") for s in r.loss_spans]
        assert spans == [t.text.replace("\\", "") for t in r.turns if t.role == "assistant"]


def test_learnt_text_is_what_the_loss_spans_cover(spark):
    # Made-up turns, some of them like the template's own control strings.
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "é"), ("assistant", "[\\INST 🙂"), ("assistant", "")]
    df = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(said)], "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(df)
    learnt = "".join(text for role, text in said if role == "assistant")
    row = chat.conversation_digests(formatted).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (5, len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
    unmasked = formatted.withColumn("loss_spans", F.slice("loss_spans", 1, 0))
    assert chat.conversation_digests(unmasked).first().loss_chars == 0


def test_page_layout():
    page = (
        "<head><title>no</title></head><h1>Top</h1><p>One <b>two</b>\n three<p>Next<script>no()</script><div hidden>no</div>"
        "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>long cell<td>1<tr><td>x<td>22</table><pre>k\n  l</pre>&amp;"
    )
    wanted = "Top\n\nOne two three\n\nNext\n\n- a\n- b\n  1. c\n\nlong cell  1\nx          22\n\nk\n  l\n\n&"
    assert page_text(page) == wanted


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        ("<table><td>a<tr><td>b</table>", "a\nb"),
        ("<div><table><tr><td>a</div>b</td><td>c</td>", "ab  c"),
        ("<ul><li>x<table><tr><td><li>y<td>z</table><li>w</ul>", "- x\n\n  - y    z\n\n- w"),
        ("<table><thead><tr><th>h<th>i<tbody><tr><td>1<td>2</table>end", "h  i\n1  2\n\nend"),
        ("<table><caption>top<td>a<td>b</table>", "top\na  b"),
    ],
)
def test_cells_stay_apart_without_all_their_tags(page, wanted):
    assert page_text(page) == wanted


@pytest.mark.parametrize("tags", ["<div>", "<ul><li>", "<p><b>", "<div></span>"])
def test_deep_nesting_takes_linear_work(tags):
    start = time.process_time()
    assert page_text(tags * 100_000 + "x").endswith("x")
    assert time.process_time() - start < 30


@pytest.mark.parametrize("start", ["<p>Hello", "Hello", "<body>Hello", "</head>Hello", "<noscript><p>no</noscript><div>Hello"])
def test_a_head_ends_without_its_end_tag(start):
    assert page_text(f"<html><head>\n<title>no</title><meta name=a><style>no</style>\n{start}<p>you") == "Hello\n\nyou"


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        ("<p>Code<textarea>\nif a &lt; b:\n    <b>\n</textarea>end", "Code\nif a < b:\n    <b>\nend"),
        ("<textarea>a\n  b", "a\n  b"),
        ("<p>Size <select><option>S<option selected>M<option>L</select>!", "Size M !"),
        ("<select><option disabled>Pick<option>S<option>L</select><select><option>1</select>", "S 1"),
        ("<select multiple><optgroup><option>S</option></optgroup><option>L</select>end", "S\nL\nend"),
        ("<select hidden><option>no</select><p>yes", "yes"),
        ("<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><style>no</style><g> no <text>1<tspan>0</tspan></text>"
         "<text>20<title>no</title></text></g></svg>end", "10\n20\nend"),
        ("Go <input type=submit value='Send it'><input type=hidden value=no><input type=image alt=map><input value=typed>", "Go Send it map typed"),
        ("<svg><foreignObject><p>a<p>b</foreignObject></svg>", "a\n\nb"),
    ],
)
def test_form_fields_and_drawings_show_their_text(page, wanted):
    assert page_text(page) == wanted


def test_tagger_finds_what_patterns_miss(spark):
    # Made-up personal data: invented addresses and numbers in invented prose.
    chance = random.Random(6)
    data = ["4111 1111 1111 1111", "+1 (372) 555-8850", "192.168.10.7", "an.na@mail.example.com", "5500-0000-0000-0004"]
    texts = [" ".join([*words(chance, 9), chance.choice(data), *words(chance, 9), chance.choice(data), "end"]) for _ in range(250)]
    tagger = pii.train_tagger(table(spark, texts).toDF("id", "text"))
    hits = []
    for text in texts[:60]:
        telling = np.array([k for k, c in enumerate(text) if c.isdigit() or c == "@"])
        tagged = pii.tagged_spans(tagger.tag(pii.char_numbers(text), telling))
        hits += [span in tagged for span in pii.pattern_spans(text)]
    assert np.mean(hits) > 0.8


def test_personal_data_in_other_forms_is_added(spark):
    # Made-up personal data: test card numbers and invented addresses and phone numbers in invented prose.
    chance = random.Random(8)

    def prose(n):
        return " ".join("".join(chance.choices("aeioulnrstdm", k=chance.randrange(2, 9))) for _ in range(n))

    plain = ["4111 1111 1111 1111", "+1 (372) 555-8850", "192.168.10.7", "an.na@mail.example.com", "5500-0000-0000-0004"]
    other = {
        "phone": ["(743) 555-3824", "743-555-3824", "743.555.3824"],
        "card": ["4111.1111.1111.1111", "5500/0000/0000/0004"],
        "ip": ["192[.]168[.]10[.]7"],
        "email": ["li.na (at) post.example.org", "li.na@post[.]example[.]org"],
    }
    texts = [f"{prose(9)} {chance.choice(plain)} {prose(9)}" for _ in range(200)]
    wanted = []
    for kind, value in [(kind, value) for kind, values in other.items() for value in values] * 5:
        before = prose(12) + " "
        wanted.append((len(texts), kind, len(before), len(before) + len(value)))
        texts.append(f"{before}{value} {prose(12)}")
    rows = pii.personal_data(table(spark, texts)).collect()
    assert not any(r.base for r in rows if r.doc_id >= 200)
    added = {(r.doc_id, s.kind, s.start, s.end) for r in rows for s in r.added}
    assert len(added & set(wanted)) >= 0.8 * len(wanted)
    assert len(added - set(wanted)) <= 0.05 * len(wanted)


def test_quality_on_held_out_labels(spark, data_root):
    root = f"{data_root}/sf0.01"
    labels = jobs.table(spark, root, "labels").select("doc_id", "quality")
    rows = jobs.quality_predictions(spark, root).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [30, 500, 20_000])
def test_sketches_of_sets_at_the_threshold_stay_close(size, percent):
    drawn = np.random.default_rng(size + percent)
    limit = ngram_join.most_bits_apart(percent)
    for _ in range(50):
        every = drawn.integers(0, 1 << 64, size, np.uint64)
        own = size * (100 - percent) // 200  # n-grams that only one of the two sets holds
        left, right = (ngram_join.sketch(np.unique(grams)) for grams in (every[own:], every[: size - own]))
        apart = int(np.unpackbits((left ^ right).view(np.uint8)).sum())
        assert apart <= min(limit, 2 * own)
