"""Licence texts as source files hold them."""

import random

import numpy as np
import pytest

from txnflow.llm import licences
from txnflow.llm.licence_texts import LICENCES


def found(text):
    index = licences.TemplateIndex()
    return licences.matches(text, index, licences.WordNumbers(index.known))


def commented(text, mark, width=7):
    words = text.split()
    return "\n".join(" ".join([mark, *words[i : i + width]]) for i in range(0, len(words), width))


@pytest.mark.parametrize("name", LICENCES)
@pytest.mark.parametrize("mark", ["//", "#", " *", "%", "dnl"])
def test_commented_licence(name, mark):
    text = "int before;\n" + commented(LICENCES[name], mark) + "\nint after;"
    ((licence, share, _, start, end, _),) = found(text)
    assert (licence, share) == (name, 1.0)
    assert text[start:end].split()[0] == LICENCES[name].split()[0] and text[end:] == "\nint after;"


def test_licence_with_a_sentence_added_and_a_second_copy():
    words = LICENCES["BSD"].split()
    longer = " ".join([*words[:30], *["further"] * 25, *words[30:]])
    assert [(m[0], m[1]) for m in found(f"{longer} code between {LICENCES['BSD']}")] == [("BSD", 1.0)] * 2


def plain_score(template, words):
    """The best score of the whole template anywhere in ``words``, over all cells."""
    row = [0] * (len(words) + 1)
    for word in template:
        new = [row[0] - 1]
        for j, other in enumerate(words):
            new.append(max(row[j + 1] - 1, new[-1] - 1, row[j] + (licences.MATCHED if word == other else -1)))
        row = new
    return max(row)


@pytest.mark.parametrize("seed", range(30))
def test_band_holds_the_best_alignment(seed):
    rng = random.Random(seed)
    index = licences.TemplateIndex()
    number = index.names.index(["BSD-3-Clause", "MIT", "Apache-2.0"][seed % 3])
    template = index.words[number]
    text = []
    for word in template.tolist():
        text += [0] * (rng.random() < 0.04) * rng.randint(1, 30)
        if rng.random() > 0.06:
            text.append(0 if rng.random() < 0.04 else word)
    text = np.array(template.tolist()[-20:] + [0] * 50 + text + [0] * 50 + template.tolist()[:20])
    template_at, text_at = index.common(number, text)
    links = licences.chain(template_at, text_at, len(template))
    low, high = licences.band(template_at[links], text_at[links], len(template), len(text))
    assert licences.aligned(template, text, low, high)[0] == plain_score(template.tolist(), text.tolist())


def test_band_stays_narrow_for_a_long_template():
    words = [f"w{i * i % 5003}" for i in range(5000)]
    index = licences.TemplateIndex({"long": " ".join(words)})
    text = np.array([index.known[w] for w in words])
    template_at, text_at = index.common(0, text)
    links = licences.chain(template_at, text_at, len(text))
    low, high = licences.band(template_at[links], text_at[links], len(text), len(text))
    assert (high - low).sum() < 80 * len(text)
    assert licences.matches(" ".join(words), index, licences.WordNumbers(index.known))[0][1] == 1.0
