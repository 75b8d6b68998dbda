"""Brute-force reference implementations of the corpus operators, and synthetic test corpora."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from tokenizers import Tokenizer

from millrace.runtime import arrow_schema, to_struct_type

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Synthetic edge cases: nulls, blank text, non-Latin scripts, very long words, duplicate IDs and duplicate rows.
EDGE_CASE_DOCS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\n\x0b\x0c\r ", "a"),
    (9004, "one", ""),
    (9005, "ÉÀ İ K ß 日本語 テキスト\u00a0kein\u2003Trenner 😀 \x00 \x1c x", "é"),
    (9006, "w" * 5000 + " " + "w" * 4999 + "x", "b"),
    (
        None,
        "a row without an id but with words enough to fill a window of thirteen words or more",
        "b",
    ),
    (
        9007,
        "A row without an id but with words enough to fill a window of thirteen words or more",
        "b",
    ),
    (
        9008,
        "the very same row given twice over with enough words in it for one whole window",
        None,
    ),
    (
        9008,
        "the very same row given twice over with enough words in it for one whole window",
        None,
    ),
    (9008, "another text under an id that is taken", "a"),
    (-(2**63), "the smallest id there is", "a"),
    (2**63 - 2, "nearly the largest id there is", "a"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size rank doc items spans block row_no node label weight kept copies verdict n_words target".split()


def create_dataframe(spark, rows, schema=DOCUMENTS_SCHEMA, n_parts=3):
    """Create a DataFrame with `n_parts` partitions from the given rows."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, to_struct_type(schema)).repartition(n_parts)


def with_conflicting_columns(df):
    """Prepend columns that collide with the operators' internal names, plus one with a dot in its name."""
    return df.selectExpr(
        *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`", "*"
    )


def prose(seed, n_words: int) -> list[str]:
    """Generate random synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    syllables = "an ber co dis el fu gra hi is jo ka lum me nor o pre qui ro sta tion un ve wa xy zo".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def ascii_lower(text) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality_counts(text) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = ngrams(words, 3)
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def quality_verdict(text, rules) -> tuple[bool, float]:
    """Return whether the text passes the filter and the fraction of its bytes in compression-ratio outlier chunks."""
    data = (text or "").encode()
    words = split_on_whitespace(text)
    band_tables = [rules.bands]
    if len(data) - len(text or "") <= len(data) / 1000:
        band_tables.append(rules.ascii_bands)
    if 3 * sum(bool(re.search("[#*$%&|<>]", word)) for word in words) >= len(words) > 0:
        band_tables.append(rules.symbol_bands)

    def is_outlier(chunk: bytes) -> bool:
        ratio = len(zstandard.compress(chunk, rules.level)) / len(chunk)
        log_length = math.log(len(chunk))
        return any(
            not np.interp(log_length, np.log(lengths), lows)
            <= ratio
            <= np.interp(log_length, np.log(lengths), highs)
            for lengths, lows, highs in (zip(*bands) for bands in band_tables)
        )

    chunks = [
        data[start : start + rules.chunk_bytes]
        for start in range(0, len(data), rules.chunk_bytes)
    ]
    outlier_frac = sum(len(chunk) for chunk in chunks if is_outlier(chunk)) / max(
        len(data), 1
    )
    return (
        not (
            quality_counts(text)[-1]
            or is_outlier(data)
            or outlier_frac > rules.max_odd_chunk_share
        ),
        outlier_frac,
    )


def find_benchmark_overlap(
    text, benchmark, length: int = 10
) -> tuple[list[str], set[int], list[str]]:
    """Return the normalized words, the word positions that overlap the benchmark, and the matching item IDs."""
    words = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    ngram_index = {}
    for item_id, item_text in benchmark:
        size = min(len(item_words := normalized_words(item_text)), length)
        if size and size not in ngram_index:
            ngram_index[size] = {}
            for start, ngram in enumerate(ngrams(words, size)):
                ngram_index[size].setdefault(ngram, []).extend(
                    range(start, start + size)
                )
        item_hits = {
            pos
            for ngram in ngrams(item_words, size)
            if size
            for pos in ngram_index[size].get(ngram, ())
        }
        hit_positions |= item_hits
        item_ids |= {str(item_id)} if item_hits and item_id is not None else set()
    return words, hit_positions, sorted(item_ids)


def shingles(text) -> set:
    words = split_on_whitespace(ascii_lower(text))
    return set(ngrams(words, min(5, len(words)))) if words else set()


def components(rows) -> list[tuple]:
    """Return each row's doc_id, shingle count, smallest ID in its connected component, and keep flag."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    candidates = sorted(
        (
            (doc_id, grams)
            for doc_id, grams in shingle_sets
            if grams and doc_id is not None
        ),
        key=lambda row: len(row[1]),
    )
    for i, (left_id, smaller) in enumerate(candidates):
        for right_id, larger in candidates[i + 1 :]:
            if 4 * len(smaller) < 3 * len(larger):
                break
            n_common = len(smaller & larger)
            if (
                4 * n_common >= 3 * (len(smaller) + len(larger) - n_common)
                and labels[left_id] != labels[right_id]
            ):
                low, high = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return [
        (doc_id, len(grams), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, grams in shingle_sets
    ]


def find_duplicate_positions(rows, length: int) -> list[set[int]]:
    """Return, for each row, the word positions covered by n-grams that also occur under a smaller doc_id."""
    ranked = [
        (
            math.inf if doc_id is None else doc_id,
            ngrams(split_on_whitespace(text), length),
        )
        for doc_id, text, *_ in rows
    ]
    min_rank = {}
    for rank, doc_ngrams in ranked:
        for ngram in doc_ngrams:
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    return [
        {
            start + offset
            for start, ngram in enumerate(doc_ngrams)
            if min_rank[ngram] < rank
            for offset in range(length)
        }
        for rank, doc_ngrams in ranked
    ]


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def unigram_scores(rows) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_on_whitespace(ascii_lower(text)), None])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, name: str = "byte_bpe_50k.json") -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def archive_rows(pages) -> list[tuple]:
    """Return each page's ID, payload size and digest, record type, and original response ID if it is a revisit."""
    original_ids = {}
    for page_id, _, html in pages:
        if page_id is not None and len((html or "").encode()) >= 100:
            original_ids[html] = min(page_id, original_ids.get(html, page_id))
    return [
        (page_id, len((html or "").encode()), sha256(html or ""))
        + (
            ("response", None)
            if original_ids.get(html, page_id) == page_id
            else ("revisit", original_ids[html])
        )
        for page_id, _, html in pages
    ]


def merkle_leaf(row) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof path, with one (left, right) sibling pair per level."""
    paths, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            index = leaf_index >> level
            path.append(
                (nodes[index - 1], "")
                if index % 2
                else ("", "".join(nodes[index + 1 : index + 2]))
            )
        nodes, level = [
            sha256("".join(nodes[start : start + 2]))
            for start in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], paths


def compute_merkle_root(node: str, path) -> str:
    for left, right in path:
        node = sha256(left + node + right)
    return node


def merkle_proofs(rows) -> list[tuple]:
    """Map (doc_id, source, lang, n_chars, text) rows to (doc_id, leaf, subroot, root, sibling digest, proof path)."""
    groups = {}
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, merkle_leaf(row))
    ):
        groups.setdefault(b"" if row[2] is None else b"." + row[2].encode(), []).append(
            row
        )
    subtrees = [
        (groups[lang], *_build_merkle_tree(list(map(merkle_leaf, groups[lang]))))
        for lang in sorted(groups)
    ]
    root, upper_paths = (
        _build_merkle_tree([subroot for _, subroot, _ in subtrees])
        if rows
        else (None, [])
    )
    return [
        (
            row[0],
            merkle_leaf(row),
            subroot,
            root,
            sha256("".join(map("".join, lower + upper))),
            lower + upper,
        )
        for (group_rows, subroot, lower_paths), upper in zip(subtrees, upper_paths)
        for row, lower in zip(group_rows, lower_paths)
    ]


def repaired(rows, costs) -> tuple[tuple, list[tuple]]:
    """Repair one conversation's (turn, role, text) rows and return its report and (role, text, edit, turn) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    seen, defects, best_scripts = set(), Counter(), {"": (0, "", [])}

    def extend_scripts(scripts: dict, edits: list[tuple], result: dict) -> dict:
        """Extend the scripts by one edit, keeping the cheapest in `result` for each state (last role's initial)."""
        for state, (cost, audit, output_rows) in scripts.items():
            for edit_cost, op_code, row in edits:
                next_state = state if row is None else row[0][:1]
                if row is None or (
                    next_state and state + next_state in ("s", "u", "su", "ua", "au")
                ):
                    script = (
                        cost + edit_cost,
                        audit + op_code,
                        output_rows + [row] * (row is not None),
                    )
                    result[next_state] = min(
                        result.get(next_state, script), script, key=lambda x: x[:2]
                    )
        return result

    def with_insertions(scripts: dict) -> dict:
        insertions = [
            (costs.insert, "I", (role, "", "I", None)) for role in ("user", "assistant")
        ]
        for _ in range(3):
            scripts = extend_scripts(scripts, insertions, dict(scripts))
        return scripts

    for turn, role, text in rows:
        words, edits = split_on_whitespace(text), [(costs.delete, "D", None)]
        defect = (
            "blank"
            if not words
            else "duplicate" if (role, text) in seen else words[-1][-1] not in ".!?"
        )
        if defect in (True, False):
            edits.append((defect * costs.truncated, "K", (role, text, "K", turn)))
            for new_role in ("user", "assistant"):
                edits.append(
                    (
                        defect * costs.truncated + costs.rerole,
                        "R",
                        (new_role, text, "R", turn),
                    )
                )
        best_scripts = extend_scripts(with_insertions(best_scripts), edits, {})
        defects[defect] += 1
        seen.add((role, text))
    cost, audit, output_rows = min(
        script
        for state, script in with_insertions(best_scripts).items()
        if state in ("", "a")
    )
    turns = {turn for turn, _, _ in rows if turn is not None}
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_illegal = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in zip(rows, rows[1:])
    )
    return (
        n_gaps,
        defects["blank"],
        defects["duplicate"],
        defects[True],
        n_illegal,
        cost,
        audit,
    ), output_rows


def transcript_digest(rows) -> str:
    return sha256("\n".join(f"{role}:{text}" for role, text, *_ in rows))
