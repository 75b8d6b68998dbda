"""DuckDB SQL equivalents of the final results of the ``datasets`` streaming jobs."""

from millrace.plans.images_sql import SAMPLES_CTE
from millrace.plans.retrieval_sql import VECTOR_COLLECTION_UPSERT

STREAM_SHARD_READ = "SELECT * FROM sentence_pairs"

STREAM_IMAGE_PAIRING = f"""
WITH {SAMPLES_CTE} SELECT stem, class_id, md5(image) AS image_md5, greatest(image_at, label_at) AS ready_at FROM samples"""

STREAM_VECTOR_UPSERT = VECTOR_COLLECTION_UPSERT
