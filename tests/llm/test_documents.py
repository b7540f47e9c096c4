"""Operators on documents against plain Python versions, on small made-up rows with odd ones among them."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from volatica.llm import pieces
from volatica.llm.language import identify, learn_profiles
from volatica.llm.licenses import scan_licenses, signature_rules
from volatica.llm.line_templates import without_recurring_lines
from volatica.llm.near_duplicates import near_duplicates
from volatica.llm.packing import pack
from volatica.llm.quality_model import learn_quality, quality_score
from volatica.llm.quality_rules import RULES, Rule, by_rejections_per_cost, judge, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string"
ODD = [None, "", " \n\t ", "one", "one two", "ONE two", "é É", "a b c a b c a b c", "x" * 5000, "▁ a  b ", "\x00 \r\n end "]


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def prose(n, seed):
    random.seed(seed)
    return " ".join(random.choice(["the", "of", "and", "house", "river", "stone", "light", "when", "under"]) + random.choice(["", "", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, *(prose(random.Random(i).randint(3, 300), i) for i in range(40))]
    long = prose(400, 99)
    texts += [long, long, long.upper(), long + " extra", " ".join(long.split()[3:]), prose(30_000, 5)]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-4]], SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_equal_those_of_all_pairs(docs):
    texts = {r["doc_id"]: lower(r["text"]) for r in docs.collect()}
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t)
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    at = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    at[a] = at[b] = min(at[a], at[b])
    found = near_duplicates(docs, width=3, percent=85).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(sets[i]), at[i], at[i] == i) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_within_a_large_group_of_edited_copies_are_all_found(spark):
    # Made-up copies with three words changed each: few pairs are similar enough, most only nearly so.
    random.seed(4)
    texts = []
    for i in range(300):
        words = [f"w{j}" for j in range(150)]
        for j in random.sample(range(2, 148), 3):
            words[j] = f"e{i}x{j}"
        texts.append(words)
    sets = [{tuple(w[j : j + 3]) for j in range(len(w) - 2)} for w in texts]
    links = [(a, b) for b in range(300) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    at = list(range(300))
    for a, b in links:
        at = [min(at[a], at[b]) if x in (at[a], at[b]) else x for x in at]
    found = near_duplicates(spark.createDataFrame([(i, " ".join(w), "en") for i, w in enumerate(texts)], SCHEMA), width=3, percent=85)
    assert len(links) > 50 and {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(at))


def test_text_counts_equal_a_plain_count(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in judge(docs).collect():
        text = texts[r["doc_id"]]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {x for x in windows if windows.count(x) > 1} if len(windows) < 1000 else None
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        if often is not None:
            assert r["n_repeat_words"] == len({j for i, x in enumerate(windows) if x in often for j in (i, i + 1, i + 2)})


def test_rule_order_changes_no_verdict(docs):
    kept = [sorted((r["doc_id"], r["kept"]) for r in judge(docs, rules).collect()) for rules in (RULES, RULES[::-1])]
    assert kept[0] == kept[1]


def test_license_phrases_and_overlapping_signatures(spark):
    # Made-up notices.
    texts = [None, "", "CC-BY and cc\nby, ccby", "GNU Lesser General Public License, version 3", "Licensed under the Apache License, Version 2.0.", "All rights reserved"]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [found[i]["n_base"] for i in range(6)] == [0, 0, 2, 1, 0, 1]
    assert (found[2]["first_word"], found[2]["last_word"], found[2]["n_words"]) == (0, 3, 6)
    assert found[3]["labels"] == "gpl,lgpl-3.0" and found[4]["labels"] == "apache-2.0" and found[5]["base_labels"] == "reserved"
    assert found[0]["labels"] == "" and found[0]["score"] == 0.0


def examples(parts, choice):
    """A text that a parsed pattern matches, with line ends as white space; ``choice`` picks alternatives."""
    out = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                out += chr(value)
            case "IN":
                picked = choice([v for k, v in value if str(k) in ("LITERAL", "RANGE", "CATEGORY")])
                out += chr(picked) if isinstance(picked, int) and not str(picked).startswith("CATEGORY") else chr(picked[0]) if isinstance(picked, tuple) else "\n"
            case "MAX_REPEAT":
                out += "".join(examples(value[2], choice) for _ in range(choice([value[0], min(value[1], max(value[0], 1))])))
            case "SUBPATTERN":
                out += examples(value[3], choice)
            case "BRANCH":
                out += examples(choice(value[1]), choice)
    return out


def test_every_match_of_a_license_rule_holds_its_keyword():
    for rule in signature_rules():
        parsed = re._parser.parse(rule["pattern"])
        for seed in range(30):
            text = examples(parsed, random.Random(seed).choice)
            assert re.search(rule["pattern"], text) and rule["keyword"] in text, (rule, text)


def test_license_rules_share_few_keywords_and_hold_what_they_need():
    rules = signature_rules()
    # Every text is searched for each keyword.
    assert len({rule["keyword"] for rule in rules}) <= 22
    for rule in rules:
        parsed = re._parser.parse(rule["pattern"])
        assert all(re.search(rule["needs"], examples(parsed, random.Random(seed).choice)) for seed in range(30)), rule


def test_license_notices_are_found_anywhere_in_the_text(spark):
    # Made-up notices.
    texts = {
        "Released under Apache 2.0": "apache-2.0",
        "Creative Commons Attribution 4.0": "cc-by-4.0",
        "WTFPL": "wtfpl",
        "under the Mozilla Public\nLicense 2.0": "mpl-2.0",
        "GNU Lesser General\nPublic License 3": "gpl,lgpl-3.0",
        "Expat license": "mit",
        "served by Apache 2.4": "",
        "Copyright 2001 me\n" * 20_000: "copyright",
    }
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [found[i]["labels"] for i in range(len(texts))] == list(texts.values())
    assert [(x["start"], x["stop"]) for x in found[7]["detections"][:2]] == [(0, 14), (18, 32)] and len(found[7]["detections"]) == 20_000


def test_recurring_lines_go_and_copies_stay_whole(spark):
    notice = "Copyright {} by the example company of nowhere, all of it"
    own = [prose(60, i) for i in range(8)]
    rows = [(i, f"{notice.format(2000 + i)}\n{t}", "en") for i, t in enumerate(own)]
    copies = [(20 + i, "\n".join([prose(40, 50), prose(40, 51)]), "en") for i in range(6)]
    docs = spark.createDataFrame([*rows, *copies, (40, None, None), (41, "", None)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in without_recurring_lines(docs).collect()}
    assert [found[i] for i in range(8)] == own
    assert all(found[i] == t for i, t, _ in copies) and found[40] is None and found[41] == ""


def test_lines_that_differ_after_the_same_opening_stay(spark):
    opening = "the house by the river was built when"
    rows = [(i, f"{opening} {prose(50, 200 + i)}\n{prose(90, 300 + i)}", "en") for i in range(6)]
    notices = [(10 + i, f"{prose(60, 400 + i)}\n{opening} the old bridge of stone fell in {1900 + i} they say", "en") for i in range(6)]
    found = {r["doc_id"]: r["text"] for r in without_recurring_lines(spark.createDataFrame(rows + notices, SCHEMA)).collect()}
    assert found == {i: t for i, t, _ in rows} | {i: t.split("\n")[0] for i, t, _ in notices}


def test_long_passages_go_from_two_documents_but_not_from_copies(spark):
    passage, other = prose(55, 70), prose(55, 71)
    own = [prose(90, i) for i in range(60, 63)]
    rows = [(1, f"{own[0]}\n{passage}", "en"), (2, f"{passage}\n{own[1]}", "en"), (3, f"{own[2]}\n{other}", "en"), (4, f"{own[2]}\n{other}\nend", "en")]
    found = {r["doc_id"]: r["text"] for r in without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: own[0], 2: own[1], 3: rows[2][1], 4: rows[3][1]}


def test_notices_go_from_short_pages_too(spark):
    notice = "please accept all of our cookies before you go on reading this page"
    rows = [(i, f"{notice}\n{prose(10, 500 + i)}", "en") for i in range(20)]
    found = {r["doc_id"]: r["text"] for r in without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: t.split("\n")[1] for i, t, _ in rows}


def test_names_without_digits_become_fields(spark):
    names = "Ada Ben Cleo Dora Emil Finn Gina Hugo Iris Jonas".split()
    rows = [(i, f"welcome back dear {name} here is what your friends wrote today\n{prose(60, 600 + i)}", "en") for i, name in enumerate(names)]
    found = {r["doc_id"]: r["text"] for r in without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: t.split("\n")[1] for i, t, _ in rows}


def test_copies_lose_the_passages_that_other_documents_share(spark):
    passage = prose(55, 72)
    page = "\n".join(prose(40, 700 + i) for i in range(8))
    rows = [(i, f"{page}\n{passage}", "en") for i in range(1, 9)] + [(9, f"{prose(90, 720)}\n{passage}", "en")]
    found = {r["doc_id"]: r["text"] for r in without_recurring_lines(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert found == {i: t.replace("\n" + passage, "") for i, t, _ in rows}


def test_pieces_cover_every_token_once(docs):
    import tokenizers

    plain = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    unique = docs.dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in unique.collect()}
    found = pack(unique, vocabulary("byte_bpe_50k.tiktoken"), window=128, shard_tokens=20_000).collect()
    sequences = {}
    for i, text in texts.items():
        ids, at = np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 128


def test_related_documents_share_windows_however_many_shards_there_are(spark):
    # Made-up documents on 40 subjects; one subject holds a third of them.
    rng = random.Random(9)
    common = ["the", "of", "and", "was", "when", "under", "light", "house"]
    subjects = [[f"{a}{b}" for b in ("ax", "orin", "umble", "etch")] for a in [f"{x}{y}q" for x in "bcdfgklm" for y in "aeiou"]]
    rows = []
    for i in range(900):
        subject = 0 if i % 3 == 0 else rng.randrange(40)
        rows.append((i, " ".join(rng.choice(subjects[subject] if rng.random() < 0.3 else common) for _ in range(60)), subject))
    docs = spark.createDataFrame(rows, "doc_id long, text string, subject int")
    related = {}
    for shard_tokens in (2_000_000, 4_000):
        found = pack(docs, vocabulary("byte_bpe_50k.tiktoken"), window=512, shard_tokens=shard_tokens).orderBy("sequence_id", "offset").collect()
        assert sum(r["length"] for r in found) == sum({r["doc_id"]: r["doc_tokens"] for r in found}.values())
        pairs = [(rows[a["doc_id"]][2], rows[b["doc_id"]][2]) for a, b in zip(found, found[1:]) if a["sequence_id"] == b["sequence_id"]]
        related[shard_tokens] = sum(a == b for a, b in pairs) / len(pairs), len({r["sequence_id"] >> 32 for r in found})
    assert related[4_000][1] >= 15 and related[2_000_000][1] == 1
    assert related[4_000][0] > 0.9 * related[2_000_000][0] > 0.6, related


def test_merge_dropout_varies_and_decodes_to_the_text(docs):
    import sentencepiece

    model = pieces.read_model(vocabulary("piece_bpe_32k.model"))
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    kinds = [pieces.encode(F.col("text"), F.col("doc_id"), model, seed, dropout) for seed, dropout in ((1, 0.0), (1, 0.3), (2, 0.3))]
    rows = docs.select("text", *[k.alias(f"k{i}") for i, k in enumerate(kinds)]).select("*", pieces.decode(F.col("k1"), model).alias("back")).collect()
    for r in rows:
        assert r["back"] == r["text"]
        if r["text"] and "▁" not in r["text"]:
            assert r["k0"] == plain.encode(r["text"])
    assert sum(r["k1"] != r["k2"] for r in rows) > 30


def test_each_candidate_merge_is_skipped_by_its_own_hash():
    merges = pieces.Merges(pieces.read_model(vocabulary("piece_bpe_32k.model")))
    words = [*{" " + w for w in (prose(4000, 3) + " Überstraße naïve 日本語 a▁b --==-- " + "ab" * 40).split()}, "    deep", " ", "\n"]
    keys = pieces.word_keys(words, np.array([len(w) for w in words]), np.full(len(words), 7, np.uint64))
    assert len(set(keys.tolist())) == len(words)
    for dropout in (0.0, 0.1, 0.5, 1.0):
        together = pieces.merged_together(merges, words, keys, dropout)
        assert together == [pieces.merged_alone(merges, w, k, dropout) for w, k in zip(words, keys)]
    # Within one variant, a piece is made in some words and skipped in others.
    ends = [w for w in words if w.endswith("ly")]
    ids = dict(zip(words, (np.frombuffer(x, np.int32) for x in pieces.merged_together(merges, words, keys, 0.3))))
    last = {len(ids[w]) > 1 and ids[w][-1] == merges.of_char[ord("y")] for w in ends}
    assert last == {True, False}


def test_each_batch_is_encoded_once_though_its_ids_are_used_twice(monkeypatch):
    encoder = pieces.Encoder(pieces.read_model(vocabulary("piece_bpe_32k.model")), 1, 0.1)
    calls, encode = [], encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda texts, variants: calls.append(texts) or encode(texts, variants))
    texts, variants = pa.array([prose(50, 1), None, ""]), pa.array([3, 1, 2], pa.int32())
    first = encoder.encode_batch(texts, variants)
    assert encoder.encode_batch(pa.array(texts.to_pylist()), variants).equals(first) and len(calls) == 1
    assert not encoder.encode_batch(texts, pa.array([4, 1, 2], pa.int32())).equals(first) and len(calls) == 2
    assert first.to_pylist()[1:] == [None, []]


def test_texts_are_cut_into_the_same_words_by_splitting():
    rng = random.Random(5)
    for _ in range(5000):
        text = " " + "".join(rng.choices(["a", "bc", "é", " ", "\n", "\0", "\t"], [9, 9, 3, 8, 4, 0.3, 1], k=rng.randrange(12)))
        assert pieces.cut_words(text) == pieces.WORD.findall(text), repr(text)


def test_decoding_equals_the_stock_decoder():
    import sentencepiece

    model = pieces.read_model(vocabulary("piece_bpe_32k.model"))
    stock, decoder, rng = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Decoder(model), random.Random(6)
    blanks = [i for i in range(stock.get_piece_size()) if set(stock.id_to_piece(i)) == {"▁"}]
    for _ in range(3000):
        pool = rng.choice([range(stock.get_piece_size()), range(300), blanks + [300, 5000]])
        ids = rng.choices(pool, k=rng.randrange(8))
        assert decoder.decode(ids) == stock.decode(ids), ids


def test_languages_of_held_out_texts(spark):
    words = {"aa": "kola mani soru teki".split(), "bb": "zwyx brxt qwuv plzk".split()}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=30))
    docs = spark.createDataFrame([(i, text(lang, i), lang) for i in range(40) for lang in words] + [(99, None, "aa"), (98, "x", None)], SCHEMA)
    profiles = learn_profiles(docs)
    asked = spark.createDataFrame([(1, text("aa", 77), "aa"), (2, text("bb", 78), "bb"), (3, None, "und"), (4, "12 !", "und"), (5, "", "und")], SCHEMA)
    found = asked.select("lang", identify(F.col("text"), profiles).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    nothing = asked.select(identify(F.col("text"), learn_profiles(docs.limit(0))).alias("f")).collect()
    assert {r["f"]["lang"] for r in nothing} == {"und"}


def test_quality_of_held_out_texts(spark):
    text = lambda good, i: prose(60, i) if good else "!! ".join(prose(60, i).upper().split())
    docs = spark.createDataFrame([(i, text(i % 3 > 0, i), "en") for i in range(120)] + [(500, None, None), (501, "", None)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(90)] + [(95, None)], "doc_id long, good boolean")
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_score(F.col("text"), learn_quality(docs, labels)).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(90, 120)) and all(0 <= s <= 1 for s in scores.values())
    only = learn_quality(docs, labels.where("good"))
    assert all(r["s"] > 0.99 for r in docs.select(quality_score(F.col("text"), only).alias("s")).collect())


def test_rules_run_by_rejections_per_cost(spark):
    docs = spark.createDataFrame([(i, prose(400, i) if i % 2 else "one two", None) for i in range(400)], SCHEMA)
    dear = Rule("dear", "length(regexp_replace(regexp_replace(text, '([a-z]+) ([a-z]+)', '$2 $1'), '[aeiou]', '')) > 100")
    cheap, idle = Rule("cheap", "n_words > 100"), Rule("idle", "n_words < 0")
    order = by_rejections_per_cost(measured(docs), (idle, dear, cheap))
    assert [rule.name for rule in order] == ["cheap", "dear", "idle"]


def test_rules_on_an_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).collect() == []
