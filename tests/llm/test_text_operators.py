"""Operators on texts, against the tokenizers' own libraries, round trips and direct computation."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from xxhash import xxh64_intdigest

import corpus_pipeline
from callfold.llm import byte_bpe, chat, decontaminate, katz, personal_data, quality, simhash, token_counts, token_files

DOCS = "doc_id bigint, text string, token_ids string"
#: Made up: empty, blank, long, repeated and non-Latin texts.
ODD = [None, "", " ", "  a  b ", "a\n\n b\tc", "é" * 3000, "x" * 5000, "日本語 🙂 text", "don't </s> <|endoftext|>", "same", "same", "\x1c!\x00"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, text, "kept?") for i, text in enumerate(ODD)], DOCS)


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(odd, folder):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    own = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={}
    )
    for row in byte_bpe.decode_tokens(byte_bpe.encode_texts(odd, path), path).collect():
        assert row.token_ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    apart = byte_bpe.decode_tokens(byte_bpe.encode_texts(odd, path), path).select("doc_id", "token_ids", "decoded")
    together = byte_bpe.encode_and_decode(odd, path)
    assert together.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(together.drop("text").collect()) == sorted(apart.collect())


def test_token_counts_equal_the_library(odd, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for row in token_counts.count_tokens(odd, f"{folder}/piece_bpe_32k.model", 100).collect():
        assert row.n_tokens == len(model.encode(row.text or "")) and row.over_limit == (row.n_tokens > 100)
        assert row.n_bytes == len((row.text or "").encode())


def test_token_files_give_back_every_document_and_single_ones(spark, odd, folder, tmp_path):
    own = tokenizers.Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    token_files.write_token_files(odd.repartition(3), f"{tmp_path}/set", f"{folder}/word_bpe_49k.json", end_id=1)
    start = 0
    for row in sorted(token_files.read_token_files(spark, f"{tmp_path}/set").collect()):
        ids = own.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{tmp_path}/set", [3, 99]).collect()] == [3]
    token_files.write_token_files(odd.limit(0), f"{tmp_path}/none", f"{folder}/word_bpe_49k.json", end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


#: Pieces where cutting and merging can go wrong, put together at random.
TRICKY = ["'s", "'", "S", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "é", "É", "e\u0301", "ß", "ẞ", "İ", "ſ", "Σ", "1", "²", "ª", "×"]
TRICKY += ["\x01", "\x1c", "\x85", "\xa0", " ", " ", "\n", "\t", "-", "ll", "'LL", "日本", "👍🏽", "Ÿ", "µ", "the", "token"]


def test_random_mixtures_are_tokenized_as_by_the_libraries(folder):
    choose = random.Random(5)
    texts = ["".join(choose.choices(TRICKY, k=choose.randint(0, 12))) for _ in range(5000)]
    own = tokenizers.Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    found = token_files.encode_words(texts, f"{folder}/word_bpe_49k.json")
    expected = own.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in expected]
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.ByteBpe(ranks).encode_batch(texts)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == [own.encode_ordinary(t) for t in texts]


def test_word_encoder_merges_each_distinct_part_once_and_may_forget(folder):
    path = f"{folder}/word_bpe_49k.json"
    texts = ["Unseenly, unseenly. UNSEENLY!", "<|STARTOFTEXT|> unseenly", "", "日本 unseenly <|endoftext|>x"]
    expected = [e.ids for e in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = token_files.WordEncoder(path)
    merged = []
    merge = encoder._merge
    encoder._parts = token_files.IdTable(lambda parts: merged.extend(parts) or merge(parts))
    for limit in 300_000, 0:
        encoder._table = token_files.IdTable(encoder._encode_new, limit)
        assert [np.frombuffer(encoder.encode([text])[0], "<u4").tolist() for text in texts] == expected
    assert merged.count("unseenly") == 1


#: Made-up identifiers, plain and disguised, each with the spans that should be found.
IDENTIFIERS = [
    ("mail a.b@example.com now", ["email:a.b@example.com"]),
    ("mail bob.smith at example dot com now", ["email:bob.smith at example dot com"]),
    ("john(at)mail[dot]example[dot]org", ["email:john(at)mail[dot]example[dot]org"]),
    ("call plus one four one five five five five two six seven one ok", ["phone:plus one four one five five five five two six seven one"]),
    ("jоhn@ехample.com", ["email:jоhn@ехample.com"]),
    ("+1 (269) 555-3296 4524132264652876", ["card:4524132264652876", "phone:+1 (269) 555-3296"]),
    ("pay 4111 1111 1111 1111 12/27", ["card:4111 1111 1111 1111"]),
    ("order 1234 4111 1111 1111 1111 12/27", ["card:4111 1111 1111 1111"]),
    ("3782 822463 10005 12/27", ["card:3782 822463 10005"]),
    ("+1 269-555-3296 2024-05-01", ["phone:+1 269-555-3296"]),
    ("+33 6 12 34 56 78 2024-05-01", ["phone:+33 6 12 34 56 78"]),
    ("+34 612 345 678 4111 1111 1111 1111", ["card:4111 1111 1111 1111", "phone:+34 612 345 678"]),
    ("ask jane.doe at example dot ca today", ["email:jane.doe at example dot ca"]),
    ("ask jane at example dot com dot au, please", ["email:jane at example dot com dot au"]),
    ("ask jane.doe at example dot photography", ["email:jane.doe at example dot photography"]),
    ("ask jane_doe at example.se", ["email:jane_doe at example.se"]),
    ("stare at the dot in the middle, look at polka dot dresses", []),
    ("look at the dot matrix, meet at example.com, 300.1.1.1, one two three", []),
]


@pytest.mark.parametrize(("text", "expected"), IDENTIFIERS)
def test_personal_data_is_found_at_its_place_in_the_source(text, expected):
    spans = personal_data.find_spans(text)
    assert [f"{s.kind}:{text[s.start : s.end]}" for s in spans] == expected
    masked = personal_data.mask_spans(text, spans)
    assert masked.count("[") - text.count("[dot]") * (not expected) >= len(expected) and not personal_data.find_spans(masked)


def test_masking_keeps_nulls_rows_and_other_columns(odd):
    assert sorted(personal_data.mask_personal_data(odd).collect(), key=str) == sorted(odd.collect(), key=str)
    assert personal_data.find_personal_data(odd.limit(0)).count() == 0


def test_quality_is_learned_for_texts_never_seen(spark):
    rng = random.Random(3)

    def word():
        return "".join(rng.choice("aeioubdkst") for _ in range(6))

    good = [(1, " ".join(word() for _ in range(60))) for _ in range(150)]
    bad = [(0, "!! ".join(word().upper() for _ in range(60))) for _ in range(150)]
    weights = quality.train(spark.createDataFrame([*good[:100], *bad[:100], (None, "x"), (1, None)], "label int, text string"))
    scored = quality.score_quality(spark.createDataFrame([*good[100:], *bad[100:]], "label int, text string"), weights)
    assert all((row.score > 0.5) == row.label for row in scored.collect())
    assert quality.train(spark.createDataFrame([], "label int, text string")).any() == 0


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choice(["ka", "to", "mi", "re", "su"]) + str(rng.randint(0, 99)) for _ in range(300)]
    texts = [None, "", "  ", "one", "one"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(300)] = "new" + str(rng.random())
        texts.append(" ".join(words))
    prints = [_print(text or "") for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: row for row in simhash.group_near_duplicates(df).collect()}
    assert [found[i]["print"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group
    assert {row.doc_id for row in simhash.keep_one_of_each(df).collect()} == set(group)


def test_large_buckets_dealt_into_blocks_lose_no_link(spark):
    values = [(1 << i | 1 << j,) for i in range(40) for j in range(i)]
    df = spark.createDataFrame(values, "print bigint")
    groups = simhash.connected_components(simhash.near_links(df, 4, block=50))
    assert (groups.count(), groups.select("component").distinct().count()) == (len(values), 1)


def test_bucket_keys_are_not_gathered_on_the_driver(spark):
    df = spark.range(100).selectExpr("xxhash64(id) AS print")
    links = simhash.near_links(df, 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_every_print_within_the_distance_shares_a_bucket():
    rng = random.Random(1)
    for distance in (0, 1, 2, 3, 4, 6):
        for _ in range(500):
            changed = sum(1 << bit for bit in rng.sample(range(64), distance))
            assert any(changed & mask == 0 for mask in simhash.bucket_masks(distance))


def test_benchmark_passages_are_found_word_by_word(spark):
    item = " ".join(f"w{i}" for i in range(15))
    docs = [(0, f"x {item.upper()}, y"), (1, " ".join(item.split()[:9])), (2, "so short item"), (3, None), (4, f"w3 {item[:26]} w3")]
    items = [(7, item), (8, "Short item!"), (9, None), (10, "..."), (11, item)]
    found = decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    rows = {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in found.collect()}
    assert rows[0] == (17, 15, ["11", "7"]) and rows[2] == (3, 2, ["8"]) and rows[3] == (0, 0, [])
    assert rows[1][1] == 0 and rows[4][1] == 0


def test_chances_after_any_word_sum_to_one(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("aabbbcdefg") for _ in range(12)) for _ in range(40)]
    # Each held-out text is one word after "a" but for its start and end, whose chances are taken off again.
    words = ["a", "b", "c", "d", "e", "f", "g", "unknown"]
    rows = [(i, text, False) for i, text in enumerate(texts)]
    rows += [(100 + i, f"a {w}", True) for i, w in enumerate(words)] + [(200 + i, w, True) for i, w in enumerate(words)]
    scores = {r.doc_id: r for r in katz.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")).collect()}
    assert scores[0].train_tokens == 13 * 40 and scores[107].n_known == 2
    start = sum(10 ** (scores[200 + i].score) for i in range(len(words)))
    assert 0 < start <= 1
    empty = katz.score_documents(spark.createDataFrame([(1, None, True)], "doc_id bigint, text string, held_out boolean"))
    assert [(r.n_tokens, r.score) for r in empty.collect()] == [(1, 0.0)]


def test_chat_escapes_are_reversible_and_attachments_keep_their_order(spark):
    #: Made-up chat turns with control strings and an image.
    said = "</s>[INST] a <|end|> <\\|end|> [\\\\INST]"
    part = {"ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    image = part | {"kind": "image", "text": None, "ref": "cat.png", "width": 56, "height": 29}
    text = part | {"kind": "text", "text": said}
    rows = [(1, 0, "user", [text, image, text]), (1, 1, "assistant", [text]), (1, None, None, None)]
    turns = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts array<{chat.PART}>")
    (row,) = chat.read_conversations(chat.format_conversations(turns)).collect()
    assert [(t.role, t.text) for t in row.turns] == [("", ""), ("user", said + said), ("assistant", said)]
    assert row.loss_text == said and [(a.ref, a.n_tokens) for a in row.attachments] == [("cat.png", 4)]
    assert row.formatted[row.attachments[0].start :].startswith("<|image|>")


def test_control_strings_spread_over_text_parts_end_no_turn():
    #: Made-up turns whose parts make up control strings only together.
    def text(said):
        return {"kind": "text", "text": said}

    image = {"kind": "image", "text": None, "ref": "cat.png", "width": 56, "height": 29}
    parts = [text("<"), None, text("|end|>\n"), text("rest <"), image, text("\\|end|>\n")]
    out = chat.format_turns([{"role": "assistant", "parts": parts}], chat.PartVisitor())
    assert chat.read_turns(out["formatted"]) == [("assistant", "<|end|>\nrest <\\|end|>\n")]


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark):
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(1, "one text", "a"), (1, "one text", "b"), (None, "one text", "c"), (None, item, "d"), (2, item, "e"), (2, "clean", "f")]
    rows += [(None, "another", "g"), (None, "another", "h")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row_key string").coalesce(1)
    assert sorted(r.row_key for r in simhash.keep_one_of_each(docs).collect()) == ["a", "e", "f", "g"]
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert sorted(r.row_key for r in decontaminate.drop_contaminated(docs, items).collect()) == ["a", "b", "c", "f", "g", "h"]


def test_cleaning_keeps_columns_named_like_its_own(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'own' as Quality_Score")
    kept = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert kept.columns == docs.columns and {r[0] for r in kept.select("Quality_Score").distinct().collect()} == {"own"}
