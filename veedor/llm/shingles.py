"""Sets of word shingles and their bottom-k sketches (Broder 1997).

A shingle set holds one 64-bit hash per distinct n-gram of ``width`` words. A shorter text is a
single shingle, and a text without words has an empty set. The sketch is the set's ``k`` smallest
values.
"""

from itertools import accumulate
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from veedor.llm import arrays
from veedor.llm.arrays import Batches


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, offsets = arrays.hash_words(*arrays.flatten_binary_array(texts))
    shingle_hashes = arrays.hash_skipgrams(word_hashes, range(width))
    shingle_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= width:
            doc_hashes = shingle_hashes[start : end - width + 1]
        else:
            doc_hashes = arrays.hash_skipgrams(
                word_hashes[start:end], range(max(end - start, 1))
            )
        sorted_hashes = np.sort(doc_hashes.view(np.int64))
        shingle_sets.append(sorted_hashes[arrays.run_start_mask(sorted_hashes)])
    return shingle_sets


def compute_shingles(
    texts: DataFrame, width: int, keep: int | None = None
) -> DataFrame:
    """Replace ``content`` with its shingle set's ``size``, 128-bit ``digest`` and sorted ``values``.

    If ``keep`` is set, ``values`` is limited to the ``keep`` smallest hashes.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in arrays.iter_chunks(batches):
            shingle_sets = _shingle_sets(chunk["content"], width)
            sketches = [values[:keep] for values in shingle_sets]
            offsets = arrays.sizes_to_offsets([len(values) for values in sketches])
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name]
                        for name in chunk.schema.names
                        if name != "content"
                    },
                    "size": [len(values) for values in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(values.tobytes())
                        for values in shingle_sets
                    ],
                    "values": arrays.to_list_array(np.concatenate(sketches), offsets),
                }
            )

    passthrough_schema = texts.drop("content").schema.toNullable().toDDL()
    return texts.mapInArrow(
        shingle_batches,
        f"{passthrough_schema}, size long, digest binary, values array<long>",
    )


def estimated_similarity(left: str, right: str, k: int) -> str:
    """Build SQL for the Jaccard estimate: the fraction of the union's sketch in both sketches."""
    union_sketch = f"slice(sort_array(array_union({left}, {right})), 1, {k})"
    return f"size(array_intersect(array_intersect({left}, {right}), {union_sketch})) / size({union_sketch})"


def lowest_estimate(similarity: float, k: int, false_negative_rate: float) -> float:
    """Return a lower bound on the estimate for a pair with the given true similarity.

    The estimate falls below this bound with probability at most ``false_negative_rate``.
    """
    if similarity == 1:
        return 1.0

    def binomial_pmf(num_shared: int) -> float:
        log_combinations = (
            lgamma(k + 1) - lgamma(num_shared + 1) - lgamma(k - num_shared + 1)
        )
        return exp(
            log_combinations
            + num_shared * log(similarity)
            + (k - num_shared) * log(1 - similarity)
        )

    min_shared = sum(
        cdf <= false_negative_rate for cdf in accumulate(map(binomial_pmf, range(k)))
    )
    return min(min_shared / k, similarity)
