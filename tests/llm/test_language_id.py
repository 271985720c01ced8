import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import language_id
from holdfast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    language_predictions,
    make_codewords,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    write_table,
)
from tests.support import data_dir, create_df, read_rows

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language: int, seed: object, num_words: int) -> str:
    """Generate text in a synthetic language. All languages share one alphabet."""
    rng = random.Random(language)
    return generate_text(
        seed,
        num_words,
        ["".join(rng.sample("aeioubdgklmnrstжф", 3)) for _ in range(12)],
    )


def make_decoder(codewords: np.ndarray, loss_weights: np.ndarray) -> LanguageModel:
    labels = list(map(str, range(len(codewords))))
    return LanguageModel(labels, codewords, np.zeros((0, 0)), loss_weights)


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_bit_errors_below_half_the_hamming_distance(languages):
    codewords = make_codewords(languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert min_distance >= codewords.shape[1] / 4 and all(
        len(set(bit)) == 2 for bit in codewords.T
    )
    model = make_decoder(codewords, abs(codewords) / codewords.shape[1])
    rng = np.random.default_rng(0)
    for lang, codeword in enumerate(codewords):
        corrupted = codeword.astype(float)
        corrupted[
            rng.choice(len(codeword), (min_distance - 1) // 2, replace=False)
        ] *= -1
        assert model.decode(corrupted)[0] == str(lang)


def test_decode_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([0.5, -0.6])
    assert make_decoder(codewords, np.full((2, 2), 0.5)).decode(margins)[0] == "1"
    assert (
        make_decoder(codewords, np.array([[0.9, 0.1], [0.5, 0.5]])).decode(margins)[0]
        == "0"
    )


def test_learns_twelve_languages_from_capped_sample_and_flags_ambiguous_texts(spark):
    rows = [
        (i, generate_language_text(i % 12, i, 40), f"l{i % 12}") for i in range(1200)
    ]
    model = fit_language_model(
        create_df(spark, rows, LABELLED_DOCUMENT_SCHEMA), max_per_language=30
    )
    texts = [generate_language_text(i % 12, -i, 15) for i in range(120)]
    texts += [
        f"{generate_language_text(0, 0, 9000)} {generate_language_text(1, 1, 9000)}",
        "未知の文字だけ",
    ]
    *monolingual, mixed, unknown = sorted(
        identify_languages(documents(spark, texts), model).collect()
    )
    assert [(r.lang_pred, r.ambiguous) for r in monolingual] == [
        (f"l{i % 12}", False) for i in range(120)
    ]
    assert mixed.ambiguous and {mixed.lang_pred, mixed.runner_up} == {"l0", "l1"}
    assert unknown.ambiguous and max(mixed.score, unknown.score) < min(
        row.score for row in monolingual
    )


@pytest.mark.parametrize(
    "filler", ["'one text again'", "string(id)"], ids=["copies", "numbers"]
)
def test_duplicates_and_non_alphabetic_texts_do_not_dominate_training_sample(
    spark, filler
):
    rows = [(i, generate_language_text(i % 2, i, 40), f"l{i % 2}") for i in range(60)]
    filler_docs = spark.range(100_000).selectExpr("id", filler, "'l1'")
    docs = create_df(spark, rows, LABELLED_DOCUMENT_SCHEMA).union(filler_docs)
    sample = language_id._sample_by_language(docs.select("lang", "text"), 40, 0)
    assert {text for _, text, _ in rows} <= {row.text for row in sample.collect()}
    model = fit_language_model(docs, max_per_language=40)
    unseen_docs = documents(spark, [generate_language_text(1, -1, 15)])
    assert identify_languages(unseen_docs, model).first().lang_pred == "l1"


def test_chunking_preserves_ngram_buckets(monkeypatch):
    def get_sorted_buckets() -> list[int]:
        return sorted(
            np.concatenate(
                list(language_id._iter_ngram_buckets(generate_language_text(0, 0, 50)))
            )
        )

    expected = get_sorted_buckets()
    monkeypatch.setattr(language_id, "BYTES_AT_ONCE", 7)
    assert get_sorted_buckets() == expected


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in EDGE_CASE_ROWS]
    for row, (_, text, *_) in zip(predictions, EDGE_CASE_ROWS):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang_pred in (("en", "de") if has_letter else ("und",))
        assert 0 < row.score <= 1 if has_letter else row.score == 0


@pytest.mark.parametrize(
    ("rows", "language"),
    [
        ([], "und"),
        ([(1, "abc", None), (2, "12", "xx")], "und"),
        ([(1, "abc", "xx")], "xx"),
        ([(1, "abc", "yy"), (2, "abc", "xx")], "xx"),
    ],
)
def test_handles_insufficient_training_data(spark, rows, language):
    model = fit_language_model(create_df(spark, rows, LABELLED_DOCUMENT_SCHEMA))
    assert (
        identify_languages(documents(spark, ["text"]), model).first().lang_pred
        == language
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data_without_label_leakage(spark, tmp_path):
    docs = read_rows(data_dir("sf0.01"), "documents")
    held_out = [zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in docs]
    folder = write_table(
        tmp_path,
        "documents",
        doc_id=[row["doc_id"] for row in docs],
        text=[row["text"] for row in docs],
        lang=[
            "leak" if is_held_out else row["lang"]
            for row, is_held_out in zip(docs, held_out)
        ],
    )
    predictions = sorted(language_predictions(spark, folder).collect())
    assert [row.held_out for row in predictions] == held_out
    assert "leak" not in {
        label for row in predictions for label in (row.lang_pred, row.runner_up)
    }
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(predictions, docs)
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.99


def test_predictions_match_reference_implementation(spark):
    def count_ngrams(text: str) -> np.ndarray:
        encoded = f" {text} ".encode()
        counts = np.zeros(2**language_id.BUCKET_BITS)
        for start in range(len(encoded)):
            for end in range(start + 1, min(start + 4, len(encoded)) + 1):
                ngram_hash = (
                    int.from_bytes(encoded[start:end], "big") * 0x9E3779B1 % 2**32
                )
                counts[ngram_hash >> (32 - language_id.BUCKET_BITS)] += 1
        return counts

    texts_by_lang = [
        [generate_language_text(lang, seed, 12) for seed in range(9 - lang)]
        for lang in range(3)
    ]
    totals = [sum(map(count_ngrams, texts)) for texts in texts_by_lang]
    codewords = make_codewords(3)
    frequencies = np.array([t / t.sum() for t in totals])
    smoothing = 0.5 / min(map(sum, totals))
    classifiers = []
    for bit in codewords.T:
        positive = frequencies[bit > 0].mean(axis=0)
        negative = frequencies[bit < 0].mean(axis=0)
        log_ratios = np.log((positive + smoothing) / (negative + smoothing))
        classifiers.append(2 * log_ratios / ((positive - negative) @ log_ratios))

    def compute_margins(text: str) -> np.ndarray:
        counts = count_ngrams(text)
        return np.clip(
            np.array(classifiers) @ counts / (counts.sum() + language_id.DOUBT), -1, 1
        )

    correct_counts = np.array(
        [
            1 + sum(compute_margins(t) * c > 0 for t in texts)
            for texts, c in zip(texts_by_lang, codewords)
        ]
    )
    eval_texts = [
        f"{generate_language_text(n % 3, -n, 3)} {generate_language_text(n % 2, -n, n % 4 + 1)}"
        for n in range(1, 13)
    ]
    expected = []
    for eval_text in eval_texts:
        losses = (correct_counts * np.exp(-codewords * compute_margins(eval_text))).sum(
            axis=1
        ) / correct_counts.sum(axis=1)
        odds = np.exp(-language_id.SHARPNESS * losses)
        expected.append(
            (str(losses.argmin()), pytest.approx(odds.max() / odds.sum(), abs=1e-4))
        )

    rows = [
        (0, text, str(lang))
        for lang, texts in enumerate(texts_by_lang)
        for text in texts
    ]
    model = fit_language_model(create_df(spark, rows, LABELLED_DOCUMENT_SCHEMA))
    predictions = identify_languages(documents(spark, eval_texts), model)
    assert [
        (row.lang_pred, row.score) for row in sorted(predictions.collect())
    ] == expected
