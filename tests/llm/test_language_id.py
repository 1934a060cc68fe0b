"""Language identification on invented word salad in scripts of several bytes a letter."""

import random

from starweave.llm import language_id

WORDS = {
    "ru": "это был который сказал после время человек только можно когда если ещё чтобы жизнь дело рука где очень сейчас быть",
    "uk": "це був який сказав після час людина тільки можна коли якщо ще щоб життя справа рука де дуже зараз бути",
    "bg": "това беше който каза след време човек само може когато ако още живот работа ръка къде много сега да бъде",
    "el": "αυτό ήταν που είπε μετά χρόνος άνθρωπος μόνο μπορεί όταν αν ακόμα ζωή δουλειά χέρι πού πολύ τώρα είναι και",
}


def _texts(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(" ".join(rng.choices(words.split(), k=12)), lang) for lang, words in WORDS.items() for _ in range(count)]


def test_related_languages_in_other_scripts(spark):
    model = language_id.fit_language_model(spark.createDataFrame(_texts(1, 60), "text string, lang string"))
    held = _texts(2, 50)
    assert sum(model.predict(text)[0] == lang for text, lang in held) >= 0.95 * len(held)


def test_ngrams_are_characters_and_blocks_do_not_matter(monkeypatch):
    text = "живот и работа " * 40
    whole = language_id.ngram_counts(text)
    assert whole.sum() == sum(len(text) + 2 - width + 1 for width in language_id.WIDTHS)
    monkeypatch.setattr(language_id, "_BLOCK", 50)
    assert (language_id.ngram_counts(text) == whole).all()


def test_each_language_gets_its_share_of_training_texts(spark):
    rows = _texts(3, 30) + _texts(3, 1) * 40
    drawn = language_id.different_texts(spark.createDataFrame(rows, "text string, lang string"), 10)
    assert len({r.text for r in drawn}) == len(drawn) == 40
    assert all(sum(r.lang == lang for r in drawn) == 10 for lang in WORDS)
