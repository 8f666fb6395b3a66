from __future__ import annotations

import base64
import hashlib
import os
import random
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from procura.llm import byte_bpe, chat_format, html_text, language_id, mixture, personal_data, quality_classifier
from procura.llm import neighbours, quality_rules

DOCS = "doc_id long, text string, lang string, source string, score string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, ranks_path):
    lines = open(ranks_path).read().split("\n")
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line)}
    wanted = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, draw = byte_bpe.ByteBpe(lines), random.Random(2)
    letters = " \t\n\r\x0b\x1c\x85\xa0 'stredvmlabing123½é中😀ß!?#.,-_"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(30))) for _ in range(3000)] + ["ab" * 20000, "", "  x"]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == wanted.encode_ordinary(text)
        assert codec.decode(ids.tolist()) == text.encode()
    docs = spark.createDataFrame([(1, None, None, None, "x"), (2, "it's  two\n", "en", "s", "x")], DOCS)
    got = {r.doc_id: r for r in byte_bpe.token_digests(docs, ranks_path).collect()}
    assert got[1].n_tokens == 0 and got[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[2].ids_sha256 == hashlib.sha256(" ".join(map(str, wanted.encode_ordinary("it's  two\n"))).encode()).hexdigest()


def test_texts_encoded_together_equal_those_encoded_alone(ranks_path, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 500)
    monkeypatch.setattr(byte_bpe, "TOGETHER", 3000)
    lines, draw = open(ranks_path).read().split("\n"), random.Random(3)
    texts = [" ".join("".join(draw.choices("etaoinshré", k=draw.choice((1, 3, 8, 31, 33, 90)))) for _ in range(40)) for _ in range(50)]
    together = byte_bpe.ByteBpe(lines)
    for text, ids in zip(texts, together.encode_all(texts), strict=True):
        assert ids.tolist() == byte_bpe.ByteBpe.encode(together, text).tolist()
        for piece in together.split.findall(text):
            if piece.encode() not in together.ranks:
                assert together.encode(piece).tolist() == together.merged(piece.encode())
    assert len(together.known) < 1000


def test_article_is_kept_without_the_rest_of_the_page():
    # Made-up page.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies, all of them, on every page.</div><div id="content"><h1>Title</h1>
      <p>First &amp; longest  paragraph,\n with commas, and <a href="?a>b">a link</a>.<p>Second one, also with enough words in it.
      <ul><li>Item</ul></div><div class="sidebar"><p>Other things to read, many of them, every day.</p></div>
      <section id="comments"><p>I disagree, strongly, with all that was said above.</p></section><form>Name <input></form>
      <footer>&copy; Someone</footer><script>var a = "<p>no</p>"</script></body></html>"""
    assert html_text.main_text(page) == ("Title\nFirst & longest paragraph, with commas, and a link.\n"
                                         "Second one, also with enough words in it.\nItem")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("only words") == "only words"
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_article_survives_class_names_and_small_neighbours():
    # Made-up pages.
    first, second = "The first paragraph, which is long enough.", "The second paragraph, also with enough words."
    remark = "<p>A remark of a reader, longer than all the rest, and on and on.</p>" * 9
    for name in ("content has-sidebar", "elementor-widget-text-editor"):
        page = f"<body><div class='{name}'><p>{first}</p><p>{second}</p></div><div class=sidebar><p>Other things to read here.</p></div>"
        assert html_text.main_text(page) == f"{first}\n{second}"
    parts = "".join(f"<div class='widget widget-text'><p>{text}</p></div>" for text in (first, second))
    assert html_text.main_text(f"<body><div>{parts}</div>") == f"{first}\n{second}"
    assert html_text.main_text(f"<div><p>{first}</p><p>{second}</p></div><div id=comments>{remark}</div>") == f"{first}\n{second}"
    page = f"""<body><div><h1>Title</h1></div><div>Lead</div><div>{f'<p>{first}</p>' * 6}</div><h4>Part</h4><table><tr><td>Cell</table>
      <div><a href=x>Elsewhere</a></div><ul><li>Item</ul>"""
    assert html_text.main_text(page).split("\n") == ["Title", "Lead", *[first] * 6, "Part", "Cell", "Item"]


def test_languages_from_text_and_context(spark):
    # Made-up sentences.
    rows = [(i, f"the cat and the dog went to the house number {i} " * 20, "en", "a", "x") for i in range(40)]
    rows += [(100 + i, f"der Hund und die Katze gingen zum Haus Nummer {i} " * 20, "de", "b", "x") for i in range(40)]
    rows += [(200, "the dog and the cat went home", "de", None, "x"), (201, None, "en", "a", "x"), (202, " ", None, None, "x"),
             (203, "кошка и собака пошли домой", None, "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = language_id.with_language(docs, F.col("lang"), F.col("source"), languages=("en", "de")).collect()
    got = {r.doc_id: r.detected for r in found}
    assert all(got[i].language == "en" and got[100 + i].language == "de" for i in range(40)) and got[200].language == "en"
    assert not any(got[i].accepted for i in (201, 202, 203)) and len(found) == len(rows)


def test_mix_reaches_targets_and_keeps_its_order(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(1, 50), "en", draw.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(300)]
    docs = spark.createDataFrame(rows + [(999, None, None, "b", "x")], DOCS)
    got = mixture.training_mix(docs).collect()
    source = {i: s for i, _, _, s, _ in rows} | {999: "b"}
    total = sum(r.size for r in got)
    for name in ("a", "b", "c", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert 0 <= own[0].target - sum(r.taken for r in own) < 1
        assert own[0].source_size == sum(r.size for r in own)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    assert abs(sum({source[r.doc_id]: r.target for r in got}.values()) - 1.5 * total) < 1
    assert sorted(got) == sorted(mixture.training_mix(docs.repartition(7)).collect())
    assert mixture.training_mix(docs.limit(0)).count() == 0
    assert set(mixture.mixed_documents(docs).columns) == set(docs.columns)


def test_personal_data_by_pattern_and_by_learned_context(spark):
    # Made-up identifiers.
    rows = [(i, f"Call me +1 ({300 + i}) 555-01{i:02d} now.", "en", "s", "x") for i in range(12)]
    rows += [(50, "Write to a.b@c.example.org, or 10.0.0.256 10.0.0.25", None, None, "x"),
             (51, "Card 4111 1111 1111 1111 or 4111 1111 1111 1112", None, None, "x"), (52, None, None, None, "x"),
             (53, "call (415) 555-0199 at 9", None, None, "x"), (54, "Version 2.0 of 1984", None, None, "x"),
             (55, "Or call 020 7946 0958, 24 hours", None, None, "x"), (56, "call 12 people", None, None, "x")]
    rows += [(100 + i, f"Please call +1 ({400 + i}) 555-01{i:02d}.", "en", "s", "x") for i in range(25)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: [(personal_data.KINDS[s.kind][0], s.start, s.end) for s in r.spans]
             for r in personal_data.personal_data(docs).collect()}
    assert found[0] == [("phone", 8, 25)] and found[50] == [("email", 9, 26), ("ip", 42, 51)]
    assert found[51] == [("card", 5, 24)] or found[51] == []
    assert found[52] == found[54] == [] and found[53] == [("phone", 5, 19)]
    assert found[55] == [("phone", 8, 21)] and found[56] == []
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert clean[0] == "Call me [PHONE] now." and clean[53] == "call [PHONE] at 9" and clean[52] is None and len(clean) == len(rows)


def test_quality_rules_reject_junk_and_keep_good_documents(spark):
    draw = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    good = [(i, " ".join(draw.choices(words, k=40)), "en", "s", "x") for i in range(400)]
    junk = [(1000 + i, " ".join(w + "###" for w in draw.choices(words, k=40)), "en", "s", "x") for i in range(40)]
    odd = [(2000, None, None, None, "x"), (2001, "a b c d e " * 9, "en", "s", "x")]
    docs = spark.createDataFrame(good + junk + odd, DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(400)] + [(1000, 0), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, labels).collect()}
    assert all(got[i].kept for i in range(400)) and not any(got[1000 + i].kept for i in range(40))
    assert got[2000].base_failed and got[2001].n_repeat_words == 45 and got[2001].base_failed
    assert quality_rules.measures("a a\na a\nb #\n\n")[:4] == (6, 5 + 1, 1, 1)


def test_binomial_bound_is_exact():
    assert quality_rules.chance_of_at_most(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert quality_rules.chance_of_at_most(2, 4, 0.5) == pytest.approx(11 / 16)
    assert quality_rules.certified_rungs({6: 20}, 0.02, 0.05) == 0 and quality_rules.certified_rungs({6: 400}, 0.02, 0.05) == 6


def test_classifier_learns_from_labels_outside_the_held_out(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(["good", "fine", "clear", "calm"] if i % 2 else ["spam", "junk", "noise", "calm"], k=30)),
             "en", "s", "x") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, "x"), (901, "", None, None, "x")], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(900, None)], "doc_id long, quality int")
    got = quality_classifier.quality_scores(docs, labels, F.col("doc_id") % 3 == 1).collect()
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(held) == 100 and all(r.predicted == r.doc_id % 2 for r in held)
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality_classifier.quality_scores(docs, labels.limit(0), F.col("doc_id") < 0).collect()} == {0.5}


def test_neighbours_equal_brute_force_on_few_rows(spark):
    import numpy as np

    draw = np.random.default_rng(4)
    vectors = [draw.normal(size=8).tolist() for _ in range(60)] + [[1.0] + [0.0] * 7] * 5
    rows = [(i, v) for i, v in enumerate(vectors)] + [(70, None), (71, [0.0] * 8), (72, [float("nan")] * 8), (73, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 61, 10):
        near = sorted((-float(unit[i] @ unit[query]).__round__(12), i) for i in range(65) if i != query)[:5]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == [i for _, i in near] and [r.rank for r in mine] == [1, 2, 3, 4, 5]
    assert neighbours.nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_speakers_are_recovered_in_one_or_many_stretches(spark, monkeypatch):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, None, "Because."), (1, 3, "Human", "And then?"),
            (2, 0, None, "User: Hello?\nAssistant: Hi.\nUser: Bye."), (None, None, None, None), (3, 0, "user", "x")]
    rows += [(9, i, ("user", "assistant")[i % 2] if i % 5 else None, f"turn {i}" + "?" * (1 - i % 2)) for i in range(50)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    results = []
    for steps in (4096, 7):
        monkeypatch.setattr(chat_format, "STEPS", steps)
        results.append(sorted((r.conv_id or 0, r.turn or 0, r.part, r.role, r.rendered)
                              for r in chat_format.canonical_turns(chats).collect()))
    assert results[0] == results[1]
    roles = {(c, t, p): role for c, t, p, role, _ in results[0]}
    assert [roles[1, t, 0] for t in range(4)] == ["system", "user", "assistant", "user"]
    assert [roles[2, 0, p] for p in range(3)] == ["user", "assistant", "user"]
    assert all(roles[9, i, 0] == ("user", "assistant")[i % 2] for i in range(50))
    assert (2, 0, 1, "assistant", "<|assistant|>\nHi.\n<|end|>") in results[0]


def test_article_keeps_parts_named_like_boilerplate_and_small_sections():
    # Made-up pages.
    text = "A paragraph of the article, which is long enough."
    page = f"""<article><p>{text}</p><h2 id="related-work">Related work</h2><p class="share-price">{text}</p>
      <h2 id="search-results">Results</h2><p class="ad">Buy this, and that, and all the other things.</p></article>"""
    assert html_text.main_text(page).split("\n") == [text, "Related work", text, "Results"]
    page = f"<div>Lead</div><section>{f'<p>{text}</p>' * 6}</section><section><p>{text}</p></section><div>The end.</div>"
    assert html_text.main_text(page).split("\n") == ["Lead", *[text] * 7, "The end."]


def test_deeply_nested_page_takes_time_in_proportion():
    start = time.process_time()
    assert html_text.main_text("<ul><li>word" * 4000).count("word") == 4000
    assert time.process_time() - start < 1


def test_labels_inside_a_turn_with_a_speaker_stay():
    # Made-up turns.
    assert chat_format.spoken_parts("assistant", "Pick one:\nA: red\nB: blue") == [(2, "Pick one:\nA: red\nB: blue")]
    assert chat_format.spoken_parts("user", "Agent: Smith called me") == [(1, "Agent: Smith called me")]
    assert chat_format.spoken_parts("assistant", "Assistant: Pick one\nA: red") == [(2, "Pick one\nA: red")]
    assert chat_format.spoken_parts("user", "User: hello\nAssistant: hi") == [(1, "hello"), (2, "hi")]
    assert chat_format.spoken_parts(None, "Human: hello\nAI: hi") == [(1, "hello"), (2, "hi")]
