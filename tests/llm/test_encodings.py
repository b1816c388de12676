"""Encoders, fingerprints, page text and chat transcripts: exact round trips and brute force.

Texts, pages and chat turns are made up for the tests."""

import os
import random
import tempfile
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freshlake.llm import chat, html_text, merge_dropout, token_files, winnowing

TEXTS = ["", " ", "a", "  two  spaces ", "tab\tand\nline \n\n end ", "▁ mark ▁▁", "naïve café 😀 漢字 \x00 \x85 x", "<|endoftext|> </s>",
         "Unbroken" * 400, "The house and the garden, the house and the garden. " * 30, "a   b\n  c \n d"]


def test_pieces_equal_the_model_without_dropout_and_decode_with_it():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = merge_dropout.Encoder(path, 0, 0.0)
    for text, ids in zip(TEXTS, plain.encode(TEXTS)):
        if "▁" not in text:
            assert ids.tolist() == model.encode(text)
        assert plain.decode(ids) == text
    seen = set()
    for seed in range(5):
        varied = merge_dropout.Encoder(path, seed, 0.2)
        rows = varied.encode(TEXTS)
        assert [varied.decode(ids) for ids in rows] == TEXTS
        assert all((a == b).all() for a, b in zip(rows, merge_dropout.Encoder(path, seed, 0.2).encode(TEXTS)))
        seen.add(rows[-2].tobytes())
    assert len(seen) == 5


def test_long_words_take_the_same_merges():
    vocab = merge_dropout.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    random.seed(1)
    words = ["▁" + "".join(random.choice("theandringo") for _ in range(20)) for _ in range(50)]
    symbols = vocab.char_symbol[np.array([[ord(c) for c in w] for w in words])]
    keys = np.arange(50, dtype=np.uint64) << np.uint64(32)
    rows = merge_dropout.merge_rows(vocab, symbols.copy(), keys, 0.3)
    assert all((merge_dropout.merge_long(vocab, s.copy(), k, 0.3) == row).all() for s, k, row in zip(symbols, keys, rows))


def test_words_break_up_anew_in_each_place_document_and_copy(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = " ".join(["government"] * 400)
    docs = spark.createDataFrame([(1, text, 0), (1, text, 1), (2, text, 0)], "doc_id long, text string, copy long")
    rows = merge_dropout.encode_documents(docs, path, 1, copy="copy").collect()
    assert all(r["lossless"] for r in rows) and len({tuple(r["ids"]) for r in rows}) == 3
    encoder = merge_dropout.Encoder(path, 1, 0.1)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    whole = tuple(model.encode("government"))
    sampled = [tuple(model.encode("government", enable_sampling=True, alpha=merge_dropout.DROPOUT, nbest_size=-1)) for _ in range(4000)]
    for row in rows:
        words = _words(encoder, row["ids"])
        assert len(words) == 400 and len(set(words)) > 10
        assert abs(words.count(whole) / 400 - sampled.count(whole) / 4000) < 0.12


def _words(encoder, ids):
    """The ids of each word."""
    starts = [i for i, piece in enumerate(ids) if encoder.vocab.text[piece].startswith(b" ")] + [len(ids)]
    return [tuple(ids[a:b]) for a, b in zip(starts, starts[1:])]


def test_piece_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, None, 5), (None, "some text", 5), (2, "x", 5), (2, "x", 5)], "doc_id long, text string, ids int")
    rows = merge_dropout.encode_documents(docs, path, 1)
    assert rows.count() == 4 and rows.where("NOT lossless").isEmpty() and rows.where("n_tokens = 0").count() == 1
    assert {r["t"] for r in rows.select(merge_dropout.decode(F.col("ids"), path).alias("t")).collect()} == {"", "some text", "x"}
    assert merge_dropout.encode_documents(docs.where("false"), path, 1).isEmpty()


def test_token_files_give_every_document_back(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, part string")
    folder = tempfile.mkdtemp(dir=scratch_dir)
    index = token_files.write_documents(docs.repartition(5), f"{folder}/new", path)
    start = 0
    for row, text in zip(token_files.read_documents(index).orderBy("doc_id").collect(), TEXTS * 3, strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    masked = 0
    for (file,) in index.select("path").distinct().collect():
        table = pa.ipc.open_file(pa.memory_map(file.removeprefix("file:"))).read_all()
        assert table.schema.field("ids").type.list_size == token_files.SEQUENCE
        masked += sum(sum(row) for row in table["mask"].to_pylist())
    assert masked == start
    assert token_files.store_and_read(docs.where("false"), path).isEmpty()


def test_winnowing_against_brute_force():
    random.seed(4)
    for n in (0, 3, 15, 16, 17, 40, 47, 48, 300):
        text = "".join(random.choice("ab") for _ in range(n))
        positions, hashes = winnowing.winnow(text)
        if n >= winnowing.GRAM:
            grams = winnowing.gram_hashes(np.array([ord(c) for c in text], dtype=np.uint32)).tolist()
            width = min(winnowing.WINDOW, len(grams))
            kept = {max(range(i, i + width), key=lambda j: (-grams[j], j)) for i in range(len(grams) - width + 1)}
            assert positions.tolist() == sorted(kept) and hashes.tolist() == [grams[i] for i in sorted(kept)]
        back = winnowing.decode(winnowing.encode(positions, hashes))
        assert (back[0] == positions).all() and (back[1] == hashes).all()
    shared = "".join(random.choice("abcdefgh ") for _ in range(winnowing.GRAM + winnowing.WINDOW - 1))
    a, b = (winnowing.winnow("".join(random.choice("xyz") for _ in range(n)) + shared + "q" * n)[1] for n in (50, 77))
    assert set(a.tolist()) & set(b.tolist())


def test_fingerprint_columns(spark):
    docs = spark.createDataFrame([(None, ""), ("same text", "same text"), ("one", "other")], "a string, b string")
    prints = docs.select(winnowing.fingerprint(F.col("a")).alias("a"), winnowing.fingerprint(F.col("b")).alias("b"))
    assert [r[0] for r in prints.select(winnowing.similarity(F.col("a"), F.col("b"))).collect()] == [1.0, 1.0, 0.0]


@pytest.mark.parametrize("special_as_text", [True, False])
def test_word_encoder_gives_the_ids_of_the_library(special_as_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path, special_as_text)
    tokenizer.encode_special_tokens = special_as_text
    texts = ["<|endoftext|>", "a <|endoftext|> b  c", "a\n d \n e", " x", " ", "  a", "a ", "a  b.", "\n a b", "a\tb c\u2003 d \u3000e", "",
             "word, word. word; Word! d'accord? don't, x1. 12, e\u0301, \u00e9\u00e9: \u540d\u524d. ...,", "a,b c.d ,e . f"]
    for _ in range(2):
        assert [list(np.frombuffer(ids, encoder.dtype)) for ids in encoder.encode(texts)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body class="menu">
<header><h2>Site name</h2></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
%s<h1>A  title &amp; more</h1><p>First paragraph with <b>bold</b> text,<br>long enough to read &eacute;&#33;
<p>Second one<script>x()</script> goes on for a while, as paragraphs do.<ul><li>Short<li>Items</ul><form>Search</form><aside>More</aside><p>End.%s
<div id="comments"><p>First! A reader comment that is long enough to look like a paragraph of text.</p></div><footer>&copy; 2024</footer></body></html>"""
TEXT = ("A title & more\nFirst paragraph with bold text, long enough to read é!\nSecond one goes on for a while, as paragraphs do.\n"
        "Short\nItems\nEnd.")


@pytest.mark.parametrize("around", [("<article>", "</article>"), ("<div class=post>", "</div>"), ("<main><article class='post sidebar'>", "</article></main>")])
def test_page_text(around):
    assert html_text.main_text(PAGE % around) == TEXT


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "with-sidebar", "has-sidebar", "no-sidebar", "page has-comments", "elementor-widget"])
@pytest.mark.parametrize("inner", [("<article>", "</article>"), ("<div class=post>", "</div>"), ("<div class='nav-wrap'><main>", "</main></div>")])
def test_wrappers_with_names_of_boilerplate_keep_the_article(name, inner):
    beside = "<div class=sidebar><p>About the author, who has written many long texts.</p></div></div>"
    assert html_text.main_text(PAGE % (f"<div class='{name}'>{inner[0]}", inner[1] + beside)) == TEXT


@pytest.mark.parametrize("lead", ["A short lead.", "A lead that is about as long as the paragraphs below it, and says what they are about. " * 2])
@pytest.mark.parametrize("paragraphs", [1, 3, 12])
def test_articles_split_over_siblings_stay_whole(lead, paragraphs):
    body = ["The harbour was quiet in the morning, and the first boats came back with little to show for the night. " * 3] * paragraphs
    page = (f"<body><div class=top><a href=/>Home</a></div><div id=content><h1>The title</h1><div class=lead>{lead}</div><div class=text>"
            + "".join(f"<p>{p}</p>" for p in body) + "</div><div class=more><p>The end.</p></div></div><div class=bottom><a href=/>Imprint</a></div></body>")
    assert html_text.main_text(page).split("\n") == ["The title", lead.strip(), *(p.strip() for p in body), "The end."]


PROSE = "The share of the market rose in the spring, as the boats came back with more than in the years before. " * 3


@pytest.mark.parametrize("page, text", [
    ("<body><form id=aspnet><div><h1>Title</h1><p>%s</p></div></form></body>", "Title\n%s"),
    ("<body><form><article><p>%s</p></article><input><button>Send</button></form></body>", "%s"),
    ("<body><div aria-hidden=true><article><p>%s</p></article></div></body>", "%s"),
    ("<body><article><p>Its <span class=share>share</span> of the <a class=related-link href=x>market</a> rose.</p><p>%s</p></article>",
     "Its share of the market rose.\n%s"),
    ("<body><article><p>%s</p><pre>x = 1 <span class='token comment'># one</span></pre></article>", "%s\nx = 1 # one"),
    ("<body><main><h1>Title</h1><article><p>%s</p></article></main>", "Title\n%s"),
    ("<body><main><h1>Title</h1><p class=by>By A.</p><article><p>%s</p></article></main>", "Title\nBy A.\n%s"),
    ("<body><header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header><p>%s</p></div>", "Title\n%s"),
    ("<body><header><h1>Site</h1></header><p>%s</p>", "%s"),
])
def test_text_that_markup_must_not_hide(page, text):
    assert html_text.main_text(page % PROSE) == text % PROSE.strip()


def test_deeply_nested_pages_take_little_time():
    began = time.process_time()
    lines = ["The first line is longer than the others", *(f"line {i:05}" for i in range(11_000))]
    assert html_text.main_text("<div>" + "<div>".join(lines)) == "\n".join(lines)
    assert time.process_time() - began < 2


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, "u", "", "x"), (3, None, "<p>only", "x"), (4, "u", "<nav>menu</nav>", "x"), (4, "u", "<div></p><b>", "x"),
                                   (5, "u", "<div>" * 3000 + "deep" + "</div>" * 3000, "x")], "page_id long, url string, html string, text string")
    rows = html_text.extract_text(pages).collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("", 0), ("", 0), ("only", 4), ("", 0), ("", 0), ("deep", 4)]


def test_chat_reads_back(spark):
    said = ["plain", "\\### assistant: </turn>\n ok", "", "<next>", "#### \\b \\\\t: x", "</turn", ": "]
    turns = [(1, i, ("user", "assistant", "assistant")[i % 3], said[i % 7]) for i in range(21)]
    turns += [(2, 1, None, None), (2, 1, None, None), (2, None, "a: b", "<next></turn>"), (None, 0, "assistant", "x")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, formatted int")
    out = chat.format_conversations(rows)
    read = {r["conv_id"]: r for r in out.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [(r, t) for _, _, r, t in turns[:21]]
    assert read[1]["learned"] == [t for _, _, r, t in turns[:21] if r == "assistant"]
    assert read[1]["formatted"].count("### ") == 14
    assert [tuple(t) for t in read[2]["turns"]] == [("a: b", "<next></turn>"), ("", ""), ("", "")]
    assert read[None]["learned"] == ["x"]
    assert chat.format_conversations(rows.where("false")).isEmpty()


def test_learning_words_does_not_go_over_all_known_ones():
    class Known(dict):
        def __iter__(self):
            raise AssertionError("went over all known words")

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, text = token_files.WordEncoder(path), "The house, the garden, and the house: gone."
    encoder.known = Known()
    assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == Tokenizer.from_file(path).encode(
        text, add_special_tokens=False).ids


def test_line_ends_and_many_new_words_at_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    random.seed(5)
    texts = ["a" + "".join(random.choices(["\n", " ", "\t", "\r", "b", "C.", "\u00e9!?", "'s", "1"], [4, 4, 1, 1, 4, 2, 2, 1, 1], k=12))
             for _ in range(3000)]
    texts.append("Start " + " ".join("".join(random.choices("abcdeFG\u00e9", k=7)) for _ in range(5000)))
    pieces, pack = [], encoder._pack
    encoder._pack = lambda some: pieces.extend(some) or pack(some)
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == expected
    pieces.clear()
    encoder.known.clear()
    encoder.encode(texts[-1:])
    assert len(pieces) < 10
