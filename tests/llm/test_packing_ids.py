import os

import numpy as np
from tokenizers import Tokenizer

from tallyspark.llm.packing import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library_for_stops_after_any_character():
    characters = [chr(c) for c in range(0x3001) if not 0xD800 <= c < 0xE000]
    texts = [text for c in characters for text in (f"ab{c},cd", f"ab{c}. cd", f"{c},{c}.,x", f"a,{c}b.")]
    library = Tokenizer.from_file(PATH)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(PATH).encode(texts)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, found, expected, strict=True) if a != b] == []
