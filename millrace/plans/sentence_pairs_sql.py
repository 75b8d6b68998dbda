"""DuckDB SQL reference query for the tokenization in ``sentence_pairs``, using the stub tokenizer."""

from millrace.plans.chat_sql import words


def _token_ids_sql(sentence_col: str) -> str:
    tokens_expr = words(f"lower(coalesce({sentence_col}, ''))")
    return f"list_transform({tokens_expr}, lambda word: (1000 + ('0x' || md5(word)[:8])::BIGINT % 29000)::INT)"


PAIR_TOKENIZE = f"""
WITH ids AS (SELECT *, {_token_ids_sql("sentence1")} AS a, {_token_ids_sql("sentence2")} AS b FROM sentence_pairs),
cut AS (SELECT *, least(len(a), greatest(63, 125 - len(b))) AS k FROM ids),
joined AS (SELECT *, [101] || a[:k] || [102] || b[:125 - k] || [102] AS sequence FROM cut)
SELECT pair_id, split_name, list_resize(sequence, 128, 0) AS input_ids,
    list_transform(range(128), lambda i: (i >= k + 2 AND i < len(sequence))::INT) AS token_type_ids,
    list_transform(range(128), lambda i: (i < len(sequence))::INT) AS attention_mask, pair_label AS labels
FROM joined"""
