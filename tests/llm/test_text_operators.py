"""Operators on single texts, against plain Python over small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadscope.llm import language, packing, quality, surrogates, token_counts, toxicity, wrappers
from threadscope.llm.word_ids import word_encoder
from tests.conftest import data_root

WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# texts made up for these tests
TEXTS = ["the cat sat on the mat and the cat sat on the hat\n\nthe cat\nthe cat", "", None, "   \n\t ", "one",
         "a b c a b c a b c", "x #$ | <y> & %\x0bz\x0cq", "line\nline \nline", "naïve Straße 12ab '(it's)' !'s İΣ ½ 你好 <|endoftext|>x",
         "word " * 3000, "nospace" * 700, "tab\tand\r\nreturn\x1cfile"]
SCHEMA = "doc_id long, text string, n_words string, n_tokens string, position string, toxicity string, block string"


@pytest.fixture(scope="module")
def docs(spark):
    """Every text once and the first one twice, beside columns whose names the operators use."""
    rows = [(i, t, "w", "t", "p", "x", "b") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "w", "t", "p", "x", "b"), (None, "no id", *"wtpxb")]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_measures(docs):
    for row in quality.judge_texts(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))


def test_quality_separates_labelled_documents(spark):
    base = f"{data_root()}/sf0.01"
    judged = quality.judge_texts(spark.read.parquet(f"{base}/documents.parquet")).where("n_words >= 50")
    both = judged.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    assert both.where("passed <> (quality = 1)").count() <= 0.01 * both.count()


def test_surrogates_keep_form_distinctness_and_coreference(spark):
    # invented people, numbers and secrets
    texts = ["Call +1 (437) 555-0742 or 437-555-0742, not +1 (437) 555-0743.", "Card 5410008907924160, 5410-0089-0792-4160!",
             "jo.81@mail7.example.com wrote to Jo.81@mail7.example.com from 102.181.51.64",
             'token = "dfd1944d2e84f15e89902e34b677eb5a8a7d42ab"', "Mr. John Smith met Mrs Emma Smith", "CC BY-NC 4.0, section 1.2 of 2011", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_entities", F.lit("old"))
    out = {r.doc_id: (r.text, r.n_entities) for r in surrogates.replace_personal_data(frame, "key").collect()}
    a, b, c = re.findall(r"\(?(\d{3})\)?[ -](555-\d{4})", out[0][0])
    assert a == b != c and a != ("437", "555-0742") and out[0][1] == 3
    plain, dashed = re.fullmatch(r"Card (\d{16}), (\d{4}-\d{4}-\d{4}-\d{4})!", out[1][0]).groups()
    assert plain == dashed.replace("-", "") != "5410008907924160"
    mail, again, address = re.fullmatch(r"(\S+@\S+\.com) wrote to (\S+) from (\S+)", out[2][0]).groups()
    assert mail == again and "jo.81" not in mail and all(int(x) < 256 for x in address.split(".")) and address != "102.181.51.64"
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', out[3][0]) and out[3][0] != texts[3]
    he, his, she, hers = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+) (\w+)", out[4][0]).groups()
    assert he in surrogates.MALE_NAMES and she in surrogates.FEMALE_NAMES and his == hers != "Smith"
    assert out[5] == (texts[5], 0) and out[6] == (None, 0) and out[7] == ("", 0)


def test_surrogates_never_meet(spark):
    numbers = spark.range(5000).select(F.col("id").alias("doc_id"), F.format_string("+1 (%03d) 555-%04d", F.col("id") % 7, F.col("id")).alias("text"))
    assert surrogates.replace_personal_data(numbers, "key").select("text").distinct().count() == 5000


def test_secrets_of_any_length_and_digits_are_replaced(spark):
    # secrets made up for this test: without three digits in a row, and longer than 64 characters
    secrets = ["a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6", "0f1e2d3c4b5a6978" * 8, "ab12" * 2500]
    frame = spark.createDataFrame([(i, f"the key is {s} today") for i, s in enumerate(secrets)], "doc_id long, text string")
    for row in surrogates.replace_personal_data(frame, "key").collect():
        secret = secrets[row.doc_id]
        assert row.n_entities == 1 and secret not in row.text
        assert re.fullmatch(rf"the key is [0-9a-f]{{{len(secret)}}} today", row.text)


def test_phone_forms_of_four_languages_are_replaced(spark):
    # telephone numbers made up for this test
    numbers = ["+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "030 12345678", "+49 30 12345678", "+49 (0)30 12345678", "(030) 12345678",
               "0171/1234567", "612 345 678", "+34 612 345 678", "91 234 56 78", "020 7946 0958", "+44 20 7946 0958", "(437-555-0742)"]
    frame = spark.createDataFrame([(i, f"Tel. {n}, 2011-02-03") for i, n in enumerate(numbers)], "doc_id long, text string")
    out = {numbers[r.doc_id]: (r.text[5:-12], r.n_entities, r.text[-12:]) for r in surrogates.replace_personal_data(frame, "key").collect()}
    for number, (changed, n, rest) in out.items():
        assert n == 1 and changed != number and rest == ", 2011-02-03", number
        assert re.sub(r"\d", "0", changed) == re.sub(r"\d", "0", number)
    own = {n: re.sub(r"\D", "", out[n][0]) for n in numbers}
    assert own["+33 1 23 45 67 89"][2:] == own["01 23 45 67 89"][1:] == own["01.23.45.67.89"][1:]
    assert own["+49 30 12345678"][2:] == own["030 12345678"][1:] == own["(030) 12345678"][1:] == own["+49 (0)30 12345678"][3:]
    assert own["+34 612 345 678"][2:] == own["612 345 678"]


def test_names_keep_their_surrogate_without_a_title(spark):
    # people made up for this test
    texts = ["Mr John Smith came. Later John Smith left, and Smith's dog too; Smithson stayed.", "Dr. Weber, Prof. Dr. Anna Weber and Mr J. Weber",
             "Le docteur Jean-Luc Éluard ; Éluard dort.", "Frau von der Leyen sprach. Leyen ging.", "John Smith is not known here"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    given, family = re.fullmatch(r"Mr (\w+) (\w+) came\. Later \1 \2 left, and \2's dog too; Smithson stayed\.", out[0]).groups()
    assert given in surrogates.MALE_NAMES and given != "John" and family != "Smith"
    weber, anna = re.fullmatch(r"Dr\. (\w+), Prof\. Dr\. (\w+) \1 and Mr [A-Z]\. \1", out[1]).groups()
    assert weber != "Weber" and anna in surrogates.FEMALE_NAMES
    assert re.fullmatch(r"Le docteur \w+-\w+ (\w+) ; \1 dort\.", out[2]) and "luard" not in out[2] and "Jean" not in out[2]
    assert re.fullmatch(r"Frau von der (\w+) sprach\. \1 ging\.", out[3]) and "Leyen" not in out[3]
    assert out[4] == texts[4]


def test_word_ids_equal_the_tokenizer():
    encoder = word_encoder(WORD_VOCABULARY)
    for text in TEXTS:
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want


def test_packing_holds_every_token_once(docs):
    size = 64
    pieces = packing.pack_documents(docs, WORD_VOCABULARY, size=size, group_pieces=50).toPandas()
    encoder = word_encoder(WORD_VOCABULARY)
    for row in docs.where("doc_id > 0").collect():
        ids = np.append(encoder.encode(row.text), 1).astype("<u4")
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    assert len(pieces[pieces.doc_id == 0]) == 2 * len(pieces[(pieces.doc_id == 0)].drop_duplicates("start"))
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == np.cumsum([0, *part.length])[:-1].tolist() and part.length.sum() <= size


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    lengths = np.random.default_rng(3).integers(1, 101, 300)
    sequence, _ = packing.first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((k for k, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        room[at] -= lengths[i]
        assert sequence[i] == at


def test_token_trees_follow_edits():
    encode = token_counts.byte_encoder(BYTE_RANKS)
    count, draw = (lambda t: len(encode(t))), random.Random(5)
    for text in [t or "" for t in TEXTS] * 5:
        tree = token_counts.TokenTree.of_text(text, count)
        assert tree.total == count(text)
        edits, at = [], 0
        while at <= len(text) and len(edits) < 6:
            begin = draw.randint(at, len(text))
            end = min(len(text), begin + draw.randint(0, 900))
            edits.append((begin, end, draw.choice(["", " ", "'s", "\n\n", " new words "])))
            at = end + 1
        want = text
        for begin, end, new in reversed(edits):
            want = want[:begin] + new + want[end:]
        got, tree, _ = tree.edited(text, edits, count)
        assert got == want and tree.total == count(want)


def test_token_trees_follow_edits_of_edits():
    encode = token_counts.byte_encoder(BYTE_RANKS)
    count, draw = (lambda t: len(encode(t))), random.Random(6)
    text = " ".join(str(draw.randrange(10 ** 6)) for _ in range(3000))
    tree = token_counts.TokenTree.of_text(text, count)
    for new in ["", "x", " few new words", "", "", " much new text" * 300, "\n", ""] * 4:  # leaves empty, fill and grow in number
        before, begin = tree, draw.randint(0, len(text))
        end = min(len(text), begin + draw.choice([0, 5, 2000]))
        text, tree, encoded = tree.edited(text, [(begin, end, new)], count)
        width = len(tree.tokens) // 2
        assert tree.total == count(text) and tree.chars[1] == len(text)
        for sums in (tree.chars, tree.tokens):
            assert (sums[1:width] == sums[2:2 * width:2] + sums[3:2 * width:2]).all()
        assert encoded <= len(new) + 4 * token_counts.LEAF_CHARS
        if end == begin and new == "x" and len(before.tokens) == len(tree.tokens):  # only the paths above a few leaves change
            assert (before.chars != tree.chars).sum() <= 3 * width.bit_length()


def test_token_counts_without_repeated_lines(docs):
    counted = token_counts.count_tokens(docs, BYTE_RANKS)
    cleaned = token_counts.apply_edits(counted, token_counts.repeated_line_edits(F.col("text")), BYTE_RANKS)
    encode = token_counts.byte_encoder(BYTE_RANKS)
    for row in cleaned.collect():
        assert row.n_tokens == len(encode(row.text or ""))
        lines = [x for x in (row.text or "").split("\n") if x.strip()]
        assert len(lines) == len(set(lines))


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/x>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>T &amp; {0}</h1><p><b>One\n two<br>three<p>four {0}<div class=comments><p>Reader</p></div>"
            "</article><footer>f</footer></body></html>")
    plain = "<body><div>Always here</div><div id=text><p>Story {0}</p></div><form>Search</form></body>"
    rows = [(i, "http://a.example/1", page.format(i), "old") for i in range(3)]
    rows += [(10 + i, "http://b.example/1", plain.format(i), "old") for i in range(3)]
    rows += [(20, None, None, None), (21, "", "", ""), (22, "http://c.example", "<p>only", "x"), (22, "http://c.example", "<p>only", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = wrappers.extract_main_text(pages)
    assert out.count() == len(rows)
    texts = {r.page_id: r.text for r in out.collect()}
    assert texts[1] == "T & 1\n\nOne two three\n\nfour 1" and texts[11] == "Story 1"
    assert texts[20] == texts[21] == "" and texts[22] == "only"
    assert wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_text_around_an_article_is_content_where_it_differs(spark):
    html = "<body><div>Site name</div><div><p>Summary {0}</p></div><article><h1>Title {0}</h1><p>Same words</p></article><article>Join us</article></body>"
    rows = [(i, f"http://a.example/{i}", html.format(i)) for i in range(3)] + [(9, "http://b.example/", html.format(9))]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Summary 1\n\nTitle 1\n\nSame words"
    assert found[9] == "Title 9\n\nSame words\n\nJoin us"  # no second page to compare with


def test_text_of_one_page_only_is_not_fixed(spark):
    short, long = "<h1>Title {0}</h1><p>One {0}</p><p>Two {0}</p>", "<h1>Title {0}</h1><p>One {0}</p><p>Two {0}</p><h3>More</h3><p>Last</p>"
    rows = [(i, f"http://a.example/{i}", (long if i == 1 else short).format(i)) for i in range(4)]
    rows += [(9, "http://b.example/", "<h1>Alone</h1><p>One</p><p>Two</p>")] * 2
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title 1\n\nOne 1\n\nTwo 1\n\nMore\n\nLast" and found[2] == "Title 2\n\nOne 2\n\nTwo 2"
    assert found[9] == "Alone\n\nOne\n\nTwo"


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    odd = F.col("doc_id") % 2 == 1
    model = language.learn_languages(docs, odd, max_texts=100)
    found = language.identify_languages(docs.where(~odd), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    assert model.predict([None, "", "12 !"]) == [("und", 0.0)] * 3
    assert model.predict(["\U0001F642 123", "\U0001F642"]) == [("und", 0.0)] * 2
    assert language.letter_vector("\U00020000").any()  # a letter beyond the first 65,536 code points
    assert language.learn_languages(docs.limit(0)).predict(["text"]) == [("und", 0.0)]
    long = "the thing and " * 30_000
    assert np.allclose(language.letter_vector(long), language.letter_vector(long[:len(long) // 2]), atol=1e-2)


def test_toxicity_of_held_out_texts(spark, docs):
    base = f"{data_root()}/sf0.1"
    texts, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    model = toxicity.learn_toxicity(texts, labels, F.col("doc_id") % 4 != 2)
    judged = model.score(texts.where("doc_id % 4 = 2").join(labels, "doc_id")).select("toxic", (F.col("toxicity") >= 0.3).alias("found")).toPandas()
    assert judged[judged.toxic == 1].found.mean() > 0.75 and judged[judged.toxic == 0].found.mean() < 0.01
    odd = model.score(docs).toPandas()
    assert len(odd) == docs.count() and odd.toxicity.between(0, 1).all()
    assert toxicity.learn_toxicity(texts, labels.limit(0)).score(docs).where("toxicity = 0").count() == docs.count()


def test_stem_counts_match_a_plain_count(spark):
    texts = [("Rudeword, rudewords again", 1, 0), ("rudewording", 1, 1), ("kindly kindly", 0, 0), (None, 0, 1), ("", 1, 0), ("kind", 0, 0)]
    rows = spark.createDataFrame(texts, "text string, toxic int, half long").repartition(3)
    found = {(r["half"], r["stem"]): (r["bad"], r["good"]) for r in toxicity.count_stems(rows).collect()}
    expected = {}
    for text, toxic, half in texts:
        for stem in {w[:n] for w in toxicity.WORD.findall((text or "").lower()) for n in toxicity.STEM_CHARS}:
            bad, good = expected.get((half, stem), (0, 0))
            expected[half, stem] = (bad + toxic, good + 1 - toxic)
    assert found == expected


def test_long_texts_that_differ_late_are_not_fixed(spark):
    start = "Same opening words of every page on this host. " * 8
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", f"<div><h2>Site name</h2><p>{start}{end}</p></div>")
                                   for i, end in enumerate(["one", "two", "three"])], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(pages).collect()}
    assert found == {i: f"{start}{end}" for i, end in enumerate(["one", "two", "three"])}


STORY = "<h1>Title {0}</h1><p>Story {0} begins here and goes on for a while.</p><p>It ends with {0}.</p>"
TOLD = "Title {0}\n\nStory {0} begins here and goes on for a while.\n\nIt ends with {0}."


@pytest.mark.parametrize("layout", [
    '<body class="single has-sidebar comments-open"><nav>Menu</nav><article>{}</article></body>',
    '<div id="content-sidebar-wrap"><main>{}</main><div class="sidebar">Other things</div></div>',
    '<div class="page no-sidebar">{}</div>',
    '<form action="/"><div class="menu">Home</div><article>{}</article></form>',
    '<article><header class="entry-header">{}</header></article>',
    '<article class="post">{}</article><section class="comments"><article class="comment"><p>' + "A reader says a lot. " * 20 + "</p></article></section>",
    '<main>{}<div class="comments"><p>' + "A reader says a lot. " * 20 + "</p></div></main>",
    '<article>{}</article><div class="related"><article>Teaser one</article><article>Teaser two</article></div>',
])
def test_names_never_hide_the_content(spark, layout):
    rows = [(i, "http://h.example/", layout.format(STORY.format(i))) for i in range(3)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: TOLD.format(i) for i in range(3)}


def test_repeated_headings_and_copied_stories_stay(spark):
    recipe = "<div>Our kitchen</div><h1>Dish {0}</h1><p>About dish {0}, which is good.</p><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0} times.</p><div>Imprint</div>"
    copied = "<h1>One story</h1><p>It is told on two pages in the same words, all of them.</p><div>Read {} times</div>"
    rows = [(i, "http://r.example/", recipe.format(i)) for i in range(3)] + [(i, "http://c.example/", copied.format(i)) for i in (3, 4)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(3)] == [
        f"Dish {i}\n\nAbout dish {i}, which is good.\n\nIngredients\n\n{i} eggs\n\nMethod\n\nBoil {i} times." for i in range(3)]
    assert found[3] == "One story\n\nIt is told on two pages in the same words, all of them.\n\nRead 3 times"


def test_no_two_people_share_a_surrogate(spark):
    draw = np.random.default_rng(4)
    names = {"".join(draw.choice(list(letters)) for letters in form) for form in ("AEIOU aeiou".split()[:1] + ["bcdklnrv", "aeiou"], ["EAJL", "aeiou", "nrs", "aeo"])
             for _ in range(500)} | set(surrogates.MALE_NAMES) | set(surrogates.FEMALE_NAMES)  # most are made up
    people = spark.createDataFrame([(f"Mrs {name}",) for name in names if len(name) > 1], "text string")
    for key in ("threadscope", "another"):
        assert surrogates.replace_personal_data(people, key).select("text").distinct().count() == people.count()


def test_more_kinds_are_replaced_whole(spark):
    entities = [  # what stays and what is replaced; all made up
        ("", "Contact" + "." * 70 + "john@example.org"), ("", "müller@example.de"), ("", "a" * 3000 + "@example.org"), ("number ", "123-45-6789"),
        ("host ", "2001:db8:0:0:8a2e:370:7334:1"), ("host ", "fe80::8a2e:370"), ("key sk_live_", "abcdefghijklmnopqrstuvwx"),
        ("key AKIA", "ABCDEFGHIJKLMNOP"), ("account GB", "82 WEST 1234 5698 7654 32"), ("account DE", "89370400440532013000")]
    plain = "std::vector a::b at 12:30:45, see 10:20 and KEY::VALUE"
    frame = spark.createDataFrame([*((i, f"{kept}{told} end") for i, (kept, told) in enumerate(entities)), (99, plain)], "i int, text string")
    found = {r.i: r for r in surrogates.replace_personal_data(frame, "key").collect()}
    assert found[99].text == plain
    for i, (kept, told) in enumerate(entities):
        text = found[i].text
        assert found[i].n_entities == 1 and text.startswith(kept) and text.endswith(" end") and len(text) == len(kept + told) + 4
        new = text[len(kept):-4]
        assert not any(piece in new for piece in re.findall(r"\w{4,}", told.partition("@")[0]))


@pytest.mark.parametrize("text", ["это был первый день и он не знал что делать в городе с людьми", "to jest dom i nie ma w nim nikogo na górze",
                                  "det är en dag som alla andra och ingen vet", "αυτό είναι το σπίτι και η αυλή του"])
def test_stop_words_of_many_languages(spark, text):
    long = spark.createDataFrame([(" ".join(f"{text} {i}" for i in range(12)),)], "text string")
    assert quality.judge_texts(long).first().stop_word_share > 0.1


def test_wrappers_do_not_depend_on_the_order_of_pages(spark):
    draw = random.Random(4)
    rows = []
    for host in range(40):  # made-up pages whose blocks differ in kind and number
        for page in range(5):
            blocks = [f"<{t}>{draw.choice(['Menu', 'More', f'text {host} {page} {k}'])}</{t}>"
                      for k, t in enumerate(draw.choices(["p", "h2", "div", "ul", "section"], k=draw.randrange(2, 9)))]
            rows.append((len(rows), f"http://h{host}.example/{page}", f"<body>{''.join(blocks)}</body>"))
    texts = []
    for parts in (1, 3, 8):
        draw.shuffle(rows)
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        texts.append({r.page_id: r.text for r in wrappers.extract_main_text(pages).collect()})
    assert texts[0] == texts[1] == texts[2]
