"""Token encoders against straightforward ones, on texts that the tests make up."""

import random

from clicklens.llm.byte_pairs import ByteBpe
from clicklens.llm.licences import TemplateIndex
from clicklens.llm.wordpiece import SPLIT, TokenCounter, read_vocabulary, vocabulary_path

ODD = ["", " ", "a  b", "\r\n\t x", "a" * 3000, "<|endoftext|>", "don't stop, naïve café 123", " \u00a0x \U0001f600\U0001f600\n\n y"]


def random_texts(n=400):
    rng = random.Random(3)
    return ["".join(rng.choice("ab cdeth in\n\'sé0 1") for _ in range(rng.randrange(120))) for _ in range(n)]


def test_bpe_equals_the_library_and_decodes():
    import tiktoken

    ranks = read_vocabulary(vocabulary_path())
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + random_texts()
    bpe = ByteBpe(ranks)
    ids = bpe.encode(texts)
    assert ids == [library.encode_ordinary(text) for text in texts]
    assert [bpe.decode(i) for i in ids] == [text.encode() for text in texts]


def greedy(word, tokens):
    count = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in tokens), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_longest_match_counts():
    tokens = {b"a", b"b", b"c", b"ab", b"bcd", b"de", b"abcde"}
    counter, rng = TokenCounter(tokens), random.Random(5)
    for _ in range(5000):
        word = "".join(rng.choice("abcde") for _ in range(rng.randrange(9))).encode()
        assert counter.count(word) == greedy(word, tokens)
    for text in ODD + random_texts(100):
        assert counter.of_text(text) == sum(greedy(w.encode(), tokens) for w in counter.split(text))


def test_licence_spans_are_found_where_they_stand():
    index = TemplateIndex({"short": "Released under the MIT License.", "long": "one two three four five six seven eight nine ten"})
    text = "Some text.\nReleased  under the MIT License. One two three, FOUR five extra six seven eight nine ten end"
    found = {m.template: m for m in index.scan(text)}
    assert found["short"].coverage == found["long"].coverage == 1.0
    assert text[found["short"].start : found["short"].end] == "Released  under the MIT License."
    assert text[found["long"].start : found["long"].end].startswith("One") and text[: found["long"].end].endswith("ten")
    assert index.scan("") == [] and index.scan("the the the of the") == []
