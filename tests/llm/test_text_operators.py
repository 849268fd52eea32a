"""Operators on texts against plain versions of the same rules, odd rows included."""

from __future__ import annotations

import os
import random
import re

import pytest

from saltmarsh.llm import mixing, packing, quality, repeats, simhash, surrogates, token_counts, toxicity

# Made up for the tests: white space of all kinds, special strings, other scripts, nothing at all.
ODD_TEXTS = [None, "", " ", "\n", "a", "  a", "a  b", "a   b ", "a \n\nb", "a\n \nb", "x\t  y", "▁a ▁b", "a▁ b",
             "<|endoftext|> x<|endoftext|>", "日本語 テスト　です", "é\xa0è x", "a\r\n b\r\n", "<s> </s> x", "👍🏽 ok",
             "\x1c!\x1c a", "don't  can't ", "a a a a a a", "long" * 3000, "many words " * 4000]


@pytest.fixture(scope="module")
def documents(spark):
    chance, vocabulary = random.Random(3), [f"w{i}" for i in range(400)]
    texts = [" ".join(chance.choices(vocabulary, k=chance.randint(1, 300))) for _ in range(60)]
    passage = " ".join(chance.choices(vocabulary, k=70))
    texts += [t + " " + passage + " " + t[:40] for t in texts[:8]] + texts[10:14] + [passage] * 3
    rows = [(i, t, ["a", "b", None, "c"][i % 4], "kept", 1) for i, t in enumerate(ODD_TEXTS + texts)]
    # Columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, score int").repartition(3).cache()


def texts_of(documents) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def test_token_counts_equal_the_library(documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {i: (len(t.encode()), len(model.encode(t))) for i, t in texts_of(documents).items()}
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.document_token_counts(documents).collect()}
    assert got == want
    assert token_counts.document_token_counts(documents.limit(0)).count() == 0


def test_packed_pieces_give_back_every_token(documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents, with_ids=True).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(found.setdefault(p["doc_id"], [])) and p["length"] == len(p["ids"]) > 0
        found[p["doc_id"]] += p["ids"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found == {i: library.encode(t, add_special_tokens=False).ids + [1] for i, t in texts_of(documents).items()}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack_documents(documents.limit(0)).count() == 0


def test_differencing_spreads_evenly():
    sizes = [random.Random(n).randint(1, 900) for n in range(200)]
    sums = [sum(sizes[i] for i in window) for window in packing.differencing(sizes, 9)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= 5


def test_near_duplicate_groups_equal_all_pairs(spark, documents):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(documents).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in texts_of(documents).items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_one_row_of_each_group_stays(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(40)) for c in "abcde"}
    rows = [(1, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "c"), (None, "c"), (7, "d"), (3, "d"), (None, "d"), (4, "e")]
    df = spark.createDataFrame([(i, texts[c], c) for i, c in rows], "doc_id long, text string, name string").repartition(3)
    kept = simhash.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted((r["name"], r["doc_id"]) for r in kept.collect()) == [("a", 1), ("b", None), ("c", None), ("d", 3), ("e", 4)]


def test_links_hold_chains_together(spark):
    # Each value differs from the next in two bits, so the first and the last are far apart.
    values = [(1 << 2 * n) - 1 for n in range(31)]
    nodes = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "value long, node long")
    found = simhash.smallest_reachable(simhash.near_links(nodes)).collect()
    assert {r["node"]: r["component"] for r in found} == {n: 0 for n in range(1, 31)}


def test_repeats_are_removed_as_by_brute_force(documents):
    words = {i: t.encode().split() for i, t in texts_of(documents).items()}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, found in words.items():
        gone = {k + n for k in range(len(found) - 49) if first[tuple(found[k:k + 50])] < i for n in range(50)}
        want[i] = (len(found), len(gone), b" ".join(w for n, w in enumerate(found) if n not in gone).decode())
    assert any(n for _, n, _ in want.values())
    assert {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(documents).collect()} == want


def test_repeats_are_found_under_ids_of_any_size(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    # 2 ** 37 and more, as the ids that Spark gives to the rows of many partitions; the last two differ by 2 ** 38.
    rows = [(5, passage), (2**37 + 1, "x " + passage), (2**38 + 5, other), (2**62, passage + " y"), (2**62 + 2**38, other)]
    for parts in (1, 5):
        found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert {r["doc_id"]: r["kept"] for r in found} == {
            5: passage, 2**37 + 1: "x", 2**38 + 5: other, 2**62: "y", 2**62 + 2**38: ""}


def test_mix_meets_its_targets(documents):
    rows = mixing.mixing_plan(documents).collect()
    sizes, taken = {}, {}
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    for r in rows:
        name = source[r["doc_id"]]
        sizes[name] = sizes.get(name, 0) + r["size"]
        taken[name] = taken.get(name, 0) + r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:  # share, fix what is above its limit, share the rest again
        rest = budget - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in order if x not in full)
                  for s in order}
        above = {s for s in order if target[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for r in rows:
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in mixed.collect()) == sum(taken.values())


def test_surrogates_keep_type_distinctness_and_mentions():
    key = b"key of the tests"
    # Made-up entities.
    text = "Dr. Anna Smith, +1 (319) 555-5132, a.b@mail.example.com, 4041894974608795, 17.2.3.4. Smith left."
    new, found = surrogates.replace_entities(key, text)
    assert [k for k, _, _ in found] == ["name", "name", "phone", "email", "card", "address", "name"]
    assert not any(text[a:b] in new for _, a, b in found)
    assert new.split()[2].strip(",") == new.split()[-2] and "555-" in new
    card = re.search(r"\d{16}", new)[0]
    assert surrogates._luhn(card) == 0
    addresses = [f"{a}{b}@example.org" for a in "abcdefgh" for b in range(10)]
    changed = [surrogates.surrogate(key, "email", a) for a in addresses]
    assert len(set(changed)) == len(addresses) and not any(a == b for a, b in zip(addresses, changed))
    assert surrogates.replace_entities(key, "Licensed under version 2.0 of 1999.") == ("Licensed under version 2.0 of 1999.", [])


# All made up for the tests, or reserved for examples.
@pytest.mark.parametrize("kind, value", [
    *(("phone", v) for v in (
        "+49 30 1234567", "+33 6 12 34 56 78", "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+13195551345",
        "0049 30 1234567", "030 1234567", "06 12 34 56 78", "612 34 56 78")),
    *(("iban", v) for v in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR1420041010050500013M02606",
                            "DE88 3704 0044 0532 0130 00")),
    *(("ipv6", v) for v in ("2001:db8:85a3::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1")),
    *(("card", v) for v in ("2223003122003222", "2223 0031 2200 3222", "3782 822463 10005")),
])
def test_surrogates_cover_international_formats(kind, value):
    key = b"key of the tests"
    new, found = surrogates.replace_entities(key, f"Ask {value}, please.")
    assert found == [(kind, 4, 4 + len(value))] and value not in new
    # A surrogate is an entity of the same kind, with a right check digit if the original has one.
    other = new[4:-len(", please.")]
    assert surrogates.surrogate(key, kind, value) == other
    if kind == "iban":
        assert surrogates._account_checks(other) == surrogates._account_checks(value)
    if kind == "card":
        assert surrogates._luhn(other) == 0 and other[0] == value[0]


def test_one_number_has_one_surrogate_in_every_format():
    def digits(text):
        return re.sub(r"\D", "", surrogates.replace_entities(b"key of the tests", text)[0])

    # Made-up numbers.
    assert digits("+44 20 7946 0958") == digits("+442079460958") == "44" + digits("020 7946 0958")[1:]
    assert digits("+13195551345") == digits("+1 (319) 555-1345") == "1" + digits("319-555-1345")


@pytest.mark.parametrize("text, names", [  # made-up persons
    ("Then Anna Smith left. Smith was late.", ["Anna", "Smith", "Smith"]), ("Jürgen Groß kam.", ["Jürgen", "Groß"]),
    ("Ayer José García López habló.", ["José", "García", "López"]), ("Jean-Pierre Dupont est là.", ["Jean", "Pierre", "Dupont"]),
    ("We met Hans van der Berg and JOHN F. MILLER.", ["Hans", "Berg", "JOHN", "MILLER"]), ("Herr Dr. Müller", ["Müller"]),
])
def test_names_are_found_without_a_title(text, names):
    new, found = surrogates.replace_entities(b"key of the tests", text)
    assert [text[a:b] for _, a, b in found] == names and not any(re.search(rf"\b{n}\b", new) for n in names)


@pytest.mark.parametrize("text", ["01.02.2019 12:30:45", "+49.1234567 degrees", "+200 000 000 people", "ISBN 0306406152", "a[1::2]",
                                  "std::vector", "612 345 000", "2312251430591234", "0054994038693466", "Martin Street"])
def test_numbers_and_places_are_no_personal_data(text):
    assert surrogates.replace_entities(b"key of the tests", text) == (text, [])


def test_given_names_stand_in_one_list():
    names = [n for group in surrogates.GIVEN_NAMES.values() for n in group]
    assert len(names) == len(set(names))


def test_pseudonymize_leaves_clean_rows(documents):
    texts = texts_of(documents)
    for r in surrogates.pseudonymize(documents, "key").collect():
        assert r["entities"] == [] and (r["text"] or "") == texts[r["doc_id"]] and r["size"] == "kept"


def _labelled(spark, bad: str):
    chance, vocabulary = random.Random(5), [f"{a}{b}" for a in ("ta", "me", "ro", "li") for b in ("na", "so", "ku", "pe", "di")]
    rows = []
    for n in range(400):
        words = chance.choices(vocabulary, k=60)
        if n % 4 == 0:
            words[7] = words[30] = bad
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return df, df.where("doc_id % 3 <> 1").select("doc_id", "label")


def test_toxicity_learns_and_sees_through_disguises(spark):
    df, labels = _labelled(spark, "zorgling")
    lexicon = toxicity.learn(df, labels)
    held_out = toxicity.add_score(df.where("doc_id % 3 = 1"), lexicon).collect()
    assert all((r["score"] >= 0.7) == bool(r["label"]) for r in held_out)
    # The second word has a Cyrillic o and digits for letters.
    matcher = toxicity.Matcher(lexicon)
    assert matcher.density("you zоrg1ing!") > 0 == matcher.density("you zo") == matcher.density(None)
    assert toxicity.Matcher(toxicity.Lexicon({"trash": 1.0}, ("trash can ",))).density("a trash can") == 0
    assert toxicity.learn(df, labels.limit(0)).entries == {}


def test_toxicity_density_against_brute_force():
    chance, vocabulary = random.Random(5), ["trash", "trashy", "can", "heap", "idiot", "fine", "words"]
    entries, exceptions = {"trash": 1.0, "idiot": 0.5}, ("trash can ", "fine idiot ", "heap trash can ")
    folded = {toxicity.fold(e): w for e, w in entries.items()} | {toxicity.fold(e): 0.0 for e in exceptions}
    matcher = toxicity.Matcher(toxicity.Lexicon({toxicity.fold(e): w for e, w in entries.items()}, tuple(map(toxicity.fold, exceptions))))
    for _ in range(300):
        words = chance.choices(vocabulary, k=chance.randint(1, 12))
        text, total, until = toxicity.fold(" ".join(words)) + " ", 0.0, 0
        for at in (n for n in range(len(text) - 1) if n == 0 or text[n - 1] == " "):
            found = max((p for p in folded if text.startswith(p, at)), key=len, default=None)
            if found and at >= until:
                total += folded[found]
                until = at + len(found) if not folded[found] else until
        assert matcher.density(",  ".join(words)) == pytest.approx(total / len(words))


def test_toxicity_sees_through_spelling_and_learns_phrases(spark):
    matcher = toxicity.Matcher(toxicity.Lexicon({toxicity.fold("zorgling"): 1.0}))
    for disguised in ("zorg\u200bling", "z.o.r.g.l.i.n.g", "Z-O-R-G-L-I-N-G!", "ｚｏｒｇｌｉｎｇ", "z0rg1ing"):
        assert matcher.density(f"you {disguised} there") == pytest.approx(1 / 3), disguised
    # Made up: a long word that insults, unless it names a harmless thing.
    texts = [("you grumblewockery again", 1)] * 30 + [("the grumblewockery festival opens today", 0)] * 5 + [("a quiet day by the sea", 0)] * 200
    df = spark.createDataFrame([(i, t, label) for i, (t, label) in enumerate(texts)], "doc_id long, text string, label int")
    lexicon = toxicity.learn(df.select("doc_id", "text"), df.select("doc_id", "label"))
    scores = {r["text"]: r["score"] for r in toxicity.add_score(df.select("text").distinct(), lexicon).collect()}
    assert [scores[t] >= 0.7 for t in ("you grumblewockery again", "the grumblewockery festival opens today")] == [True, False]


def test_quality_learns_on_held_out_rows(spark):
    df, labels = _labelled(spark, "SHOUT!!!")
    scored = quality.score(df.where("doc_id % 3 = 1"), quality.train(df, labels)).collect()
    assert sum((r["score"] >= 0.5) == bool(r["label"]) for r in scored) >= 0.97 * len(scored)
    blank = quality.score(spark.createDataFrame([(None,), ("",)], "text string"), quality.train(df, labels.limit(0)))
    assert [r["score"] for r in blank.collect()] == [0.5, 0.5]
