"""Compare operators that SQL cannot express with pure-Python reference implementations. All pages and PII are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from html.parser import HTMLParser
from itertools import combinations
from statistics import fmean

import pytest

from sensorgrid.llm.language_id import identify_languages, train_language_model
from sensorgrid.llm.main_text import extract_main_text
from sensorgrid.llm.pseudonyms import PII_FORMATS, pseudonymize
from sensorgrid.llm.wrappers import Term, match_children
from tests.llm.support import documents, passes_luhn, random_text
from tests.support.compare import create_df, rows


def letter_words(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def word_features(word):
    """Return features in backoff order: the whole word, then character n-grams of decreasing length."""
    padded = f" {word} "
    ngrams = (
        [padded[start : start + width] for start in range(len(padded) - width + 1)]
        for width in (4, 3, 2)
    )
    return [[word], *ngrams, list(word)]


def reference_detect_languages(labelled, texts):
    counts = defaultdict(Counter)
    languages = sorted({lang for _, lang in labelled})
    for text, lang in labelled:
        for word in letter_words(text):
            for level, features in enumerate(word_features(word)):
                counts[lang, level].update(features)

    def log_frequency(word, lang):
        for level, features in enumerate(word_features(word)):
            if known_features := [
                feature
                for feature in features
                if any(counts[language, level][feature] for language in languages)
            ]:
                lang_counts = counts[lang, level]
                return fmean(
                    math.log(lang_counts[feature] / lang_counts.total() or 1e-7)
                    for feature in known_features
                )
        return 0

    for words in map(letter_words, texts):
        if not words:
            yield "und", 0
            continue
        likelihoods = [
            math.exp(fmean(log_frequency(word, lang) for word in words))
            for lang in languages
        ]
        yield languages[likelihoods.index(max(likelihoods))], max(likelihoods) / sum(
            likelihoods
        )


def test_language_scores_match_reference(spark):
    labelled = [
        (random_text(seed, 60, lang), lang)
        for seed in range(3)
        for lang in ("en", "de")
    ] + [("это слова", "ru")]
    texts = [
        f"{random_text(seed, seed % 7)}, {random_text(seed, seed % 5, 'de').title()} 12"
        for seed in range(10, 45)
    ]
    texts += [None, "", "ЭТО словами th", "ελληνικά", "qzq qq"]
    model = train_language_model(create_df(spark, "text string, lang string", labelled))
    expected = [
        (n, lang, pytest.approx(score))
        for n, (lang, score) in enumerate(reference_detect_languages(labelled, texts))
    ]
    assert rows(identify_languages(documents(spark, texts), model)) == expected


def test_sibling_alignment_matches_brute_force_optimum():
    rng = random.Random(0)

    def random_siblings():
        return [
            Term(rng.choice("abc"), children=[*map(Term, rng.sample("wxyz", 2))])
            for _ in range(5)
        ]

    def score_alignment(pairs):
        child_labels = [
            [{child.label for child in term.children} for term in pair]
            for pair in pairs
        ]
        return sum(0.1 + len(a & b) / len(a | b) for a, b in child_labels)

    for _ in range(200):
        left, right = random_siblings(), random_siblings()[1:]
        alignments = [
            [*zip(a, b)]
            for n in range(5)
            for a in combinations(left, n)
            for b in combinations(right, n)
        ]
        valid_alignments = [
            alignment
            for alignment in alignments
            if all(a.label == b.label for a, b in alignment)
        ]
        ordered_matches, _ = match_children(
            Term("div", children=left), Term("div", children=right)
        )
        actual = [(left[i], right[j]) for i, j in ordered_matches]
        assert actual in valid_alignments and score_alignment(actual) == pytest.approx(
            max(map(score_alignment, valid_alignments))
        )


class ReferenceBlockParser(HTMLParser):
    """Extract the text of an HTML fragment, with one line per block."""

    def __init__(self, html):
        super().__init__()
        self.blocks = [""]
        self.feed(html)
        self.close()
        self.text = "\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in ("a", "b", "em", "img", "script"):
            self.blocks.append("")

    def handle_data(self, data):
        if not self.cdata_elem:
            self.blocks[-1] += data


def random_article(rng):
    inline_templates = [
        "{}",
        "{}",
        "<b>{}</b>",
        "<em title='a>b'>{}</em>",
        "\n\t{} &amp;&#233;&lt;",
        "{}<!-- <p>no -->",
    ]
    inline_templates += [
        "{} <a href=/x>here</a>",
        "{}<img src=x>",
        "{}<script>'<p>no'</script>",
    ]
    block_templates = [
        "<p>{}</p>",
        "<P>{}<br>{}",
        "<h2>{}</h2><p>{}",
        "<ul><li>{}<li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]

    def random_sentence():
        return " ".join(
            rng.choice(inline_templates).format(random_text(rng.random(), 8))
            for _ in range(3)
        )

    parts = [
        "<h1>{}</h1>",
        *["<p>{} {}</p>"] * 3,
        *rng.choices(block_templates, k=rng.randrange(6)),
    ]
    return "".join(part.format(random_sentence(), random_sentence()) for part in parts)


def test_extracted_text_matches_stdlib_html_parser(spark):
    rng = random.Random(0)
    articles = [random_article(rng) for _ in range(60)]
    page_template = "<nav><a href=/>Home</a></nav><article>{}</article><div><h3>Readers say</h3><p>{}</div><footer>The end"
    pages = [
        (
            n,
            f"http://h{n % 2}.example/{n}",
            page_template.format(article, random_text(n, 40)),
        )
        for n, article in enumerate(articles)
    ]
    actual = extract_main_text(
        create_df(spark, "page_id long, url string, html string", pages)
    )
    assert [text for _, text in rows(actual, "page_id", "text")] == [
        ReferenceBlockParser(article).text for article in articles
    ]


def is_iso_date(value):
    try:
        return bool(date(*map(int, value.split("-"))))
    except ValueError:
        return False


def is_iban(value):
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def reference_scan(text):
    """Scan for PII at every position. Yield (value, format name) for matches and (character, None) otherwise."""
    validators = {"card": passes_luhn, "iban": is_iban, "date": is_iso_date}
    candidate_pattern = re.compile(
        rf"(?<!\w)(?:{'|'.join(pii_format.pattern for pii_format in PII_FORMATS)})(?!\w)",
        re.ASCII,
    )
    position = 0
    while position < len(text):
        value = match[0] if (match := candidate_pattern.match(text, position)) else ""
        matching_formats = (
            pii_format.name
            for pii_format in PII_FORMATS
            if value and re.fullmatch(pii_format.pattern, value, re.ASCII)
        )
        name = next(
            (name for name in matching_formats if validators.get(name, bool)(value)),
            None,
        )
        yield (token := value if name else text[position]), name
        position += len(token)


def test_pii_detection_matches_brute_force_scan(spark):
    rng = random.Random(0)
    tokens = [
        "4111 1111 1111 1111",
        "4111 1111 1111 1112",
        "+44 20 7946 0958",
        "212-555-0100",
        "jo@example.org",
    ]
    tokens += [
        "BE68 5390 0754 7034",
        "BE69 5390 0754 7034",
        "2024-02-29",
        "2023-02-29",
        "10.0.0.7",
        "otherwise",
        "12",
    ]
    tokens += [str(rng.randrange(4000, 6000)) for _ in range(20)]
    separators = [" "] * 6 + [", ", "\n"]
    texts = [
        "".join(token + rng.choice(separators) for token in rng.sample(tokens, 25))
        for _ in tokens
    ]
    scans = [list(reference_scan(text)) for text in texts]
    pii_values = sorted({token for scan in scans for token, name in scan if name})
    actual = [
        row[1:]
        for row in rows(
            pseudonymize(documents(spark, pii_values + texts), "made up for the test")
        )
    ]
    pseudonyms = {value: text for value, (text, _) in zip(pii_values, actual)}
    assert actual[len(pii_values) :] == [
        (
            "".join(pseudonyms[token] if name else token for token, name in scan),
            [name for _, name in scan if name],
        )
        for scan in scans
    ]
