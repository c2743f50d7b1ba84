import math
import random
import tracemalloc
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filinglake.llm.jobs import language_identification
from filinglake.llm.language import (
    TrainingConfig,
    count_ngrams,
    drop_rejected_languages,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import ODD_TEXTS, extra_columns_preserved, with_extra_columns

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "mi", "no", "sa", "ri"],
    "ol": ["ol", "ber", "un", "sch", "eit", "ng", "dor", "ef"],
    "ol in another script": ["ол", "бер", "ун", "ш", "ейт", "нг", "дор", "еф"],
    "unknown": ["xy", "qw", "zz", "pj", "vy", "wa"],
}


def make_synthetic_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    rows = [
        (lang[:2], make_synthetic_text(rng, lang, rng.randint(3, 200)))
        for lang in list(SYLLABLES)[:3]
        for _ in range(150)
    ]
    rows += [
        (None, make_synthetic_text(rng, "unknown", 50)),
        ("none", None),
        ("digits", "123"),
        *[rows[0]] * 100,
    ]
    return train_language_model(
        labelled(spark, rows), TrainingConfig(sample_documents=120)
    )


@given(st.lists(st.text("abÉ東 1\n", max_size=8), min_size=1, max_size=4))
def test_ngrams_are_extracted_per_padded_word(texts):
    letter_counts, features, counts, offsets = count_ngrams(
        [text.encode() for text in texts]
    )
    for row, text in enumerate(texts):
        padded = [f" {word} " for word in text.lower().replace("1", " ").split()]
        ngrams = Counter(
            word[i : i + n]
            for word in padded
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        row_slice = slice(offsets[row], offsets[row + 1])
        assert letter_counts[row] == sum(map(str.isalpha, text))
        assert counts[row_slice].sum() == ngrams.total() - ngrams[" "]
        assert features[row_slice].tolist() == count_ngrams([text.encode()])[1].tolist()


def test_features_match_ngram_hashes_for_edge_case_texts():
    def hash_ngram(ngram):
        state = 0
        for size, letter in enumerate(ngram, start=1):
            state = (
                ((state ^ state >> 15) + ord(letter) + (size if size > 1 else 0))
                * 0x9E3779B1
                % 2**32
            )
        return state >> 15

    # The invalid UTF-8 is synthetic test data.
    texts = [b"", b"12 !", b"a", "İß 東京 don't".encode(), b"ab\xff\x00cd", b"a", b""]
    for batch in [texts, *([text] for text in texts)]:
        _, features, counts, offsets = count_ngrams(batch)
        for row, text in enumerate(batch):
            words = "".join(
                c if c.isalpha() else " " for c in text.decode(errors="replace").lower()
            ).split()
            padded = [f"\0{word}\0" for word in words]
            ngrams = [
                word[i : i + n]
                for word in padded
                for n in range(1, 5)
                for i in range(len(word) - n + 1)
            ]
            row_slice = slice(offsets[row], offsets[row + 1])
            assert dict(zip(features[row_slice], counts[row_slice])) == Counter(
                hash_ngram(n) for n in ngrams if n != "\0"
            )


def test_ngrams_are_sorted_in_place():
    text = b"abcdefghi " * 20_000
    count_ngrams([b"a"])
    tracemalloc.start()
    count_ngrams([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 45 * len(text)


def test_identifies_known_languages_and_rejects_unknown(frame, model):
    rng = random.Random(15)
    languages = [lang for lang in SYLLABLES for _ in range(20)]
    documents = frame(
        [make_synthetic_text(rng, lang, rng.choice([5, 30, 400])) for lang in languages]
    )
    for row in identify_languages(documents, model).collect():
        assert row.language.rejected == (languages[row.doc_id] == "unknown")
        assert row.language.rejected or row.language.lang == languages[row.doc_id][:2]
    assert drop_rejected_languages(documents, model).count() == 60
    assert set(model.languages) == {"ka", "ol"} and len(model.languages) > 2


def test_prediction_uses_full_text(model):
    rng = random.Random(16)
    text = (
        make_synthetic_text(rng, "ka", 300)
        + " "
        + make_synthetic_text(rng, "ol", 200_000)
    )
    assert model.predict([text.encode()], 0.5)["lang"] == ("ol",)


def test_handles_edge_case_rows(frame, model):
    documents = with_extra_columns(
        frame([*ODD_TEXTS, (None, "kaki"), (3, "word")]), "language", "lang", "score"
    )
    rows = identify_languages(documents, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and extra_columns_preserved(
        rows, "lang", "score"
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.language.lang in ("ka", "ol") and 0 <= row.language.score <= 1
        else:
            assert row.language == ("und", 0, True)
    assert identify_languages(frame([]), model).isEmpty()


def test_handles_empty_or_minimal_training_data(spark):
    empty_model = train_language_model(labelled(spark, []))
    assert empty_model.predict([b"kaki", b""], 0.5) == {
        "lang": ("und", "und"),
        "score": (0, 0),
        "rejected": (False, True),
    }
    tied_model = train_language_model(
        labelled(spark, [("b", "kaki"), ("a", "kaki")] * 9),
        TrainingConfig(sample_documents=1),
    )
    assert tied_model.predict([b"kaki"], 0.5) == {
        "lang": ("a",),
        "score": (pytest.approx(1),),
        "rejected": (False,),
    }


def test_learns_every_label_and_rejects_unmatched_text(spark):
    texts = {f"l{i:03d}": chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(202)}
    trained_model = train_language_model(labelled(spark, list(texts.items())))
    predicted = trained_model.predict(
        [text.encode() for text in [*texts.values(), "ж"]], 0.5
    )
    assert predicted["lang"][:-1] == tuple(texts) and predicted["rejected"] == (
        False,
    ) * 202 + (True,)
    assert sum(block.weights.nbytes for block in trained_model.blocks) < 1 << 20


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    def extract_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        ngrams = (
            word[i : i + n]
            for word in padded
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def l2_normalize(weights):
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log(len(rows) / max(doc_frequencies[ngram], 1))
            for ngram in extract_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in extract_ngrams(text).items()
            }
        )

    rng = random.Random(17)
    rows = [
        (lang, make_synthetic_text(rng, lang, 12))
        for lang in ("ka", "ol")
        for _ in range(15)
    ]
    doc_frequencies = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(text)
    )
    trained_model = train_language_model(labelled(spark, rows))
    for lang in ("ka", "ol") * 5:
        text = make_synthetic_text(rng, lang, 20)
        centroid = l2_normalize(
            sum(
                (vectorize(train_text) for label, train_text in rows if label == lang),
                Counter(),
            )
        )
        cosine = sum(
            weight * centroid[ngram] for ngram, weight in vectorize(text).items()
        )
        predicted = trained_model.predict([text.encode()], 0.5)
        assert (predicted["lang"][0], predicted["score"][0]) == (
            lang,
            pytest.approx(cosine, abs=0.01),
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir, sample_documents):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = language_identification(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)
