"""Set similarity join: finds token sets within a given Jaccard distance of each other.

`operators.near_duplicates` is the entry point for DataFrames of texts. It builds on these modules:

    token_sets     deduplicates texts with identical tokens, so each set is compared once
    screen         prunes the many sets that share too few whole token partitions to be similar
    prefix_filter  buckets sets by rare tokens, one of which similar sets must share (exact)
    minhash        buckets sets by LSH bands, which similar sets very likely share (approximate)
    buckets        generates candidate pairs within each bucket, pruned with cheap bounds
    leaders        links most of a large cluster heuristically, so its pairs can be skipped
    blocks         finds each set a match within random blocks, for loose thresholds
    search         orchestrates these steps and verifies the candidates' exact distances
    neighbours     converts pairs of sets into per-id results
"""
