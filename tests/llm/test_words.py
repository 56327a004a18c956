import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.arrays import to_list_array
from beatbook.llm.batches import iter_text_slices
from beatbook.llm.words import WordCache, split_words
from tests.llm.samples import EDGE_CASE_TEXTS, generate_random_strings


def test_split_words_matches_python_split_on_sliced_batches():
    texts = (
        generate_random_strings(0, ["Ab", "É", " ", "\n"], 200, 60) + EDGE_CASE_TEXTS
    )
    slices = [text_slice for _, text_slice in iter_text_slices(pa.array(texts), 500)]
    words = [
        row_words
        for text_slice in slices
        for row_words in to_list_array(
            *split_words(pc.ascii_lower(text_slice))
        ).to_pylist()
    ]
    assert len(slices) > 10
    assert words == [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(pc.utf8_upper, max_bytes=200)
    for seed in range(20):
        words = generate_random_strings(seed, list("abc"), 30, 5)
        assert cache(pa.array(words, pa.large_string())).to_pylist() == [
            word.upper() for word in words
        ]
