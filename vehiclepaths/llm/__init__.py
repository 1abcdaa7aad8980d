"""Prepare text corpora for training language models.

| Module | Purpose |
| --- | --- |
| `quality_rules`, `quality_classifier` | Detect low-quality text with thresholds or boosted trees |
| `simhash`, `embedding_dedup` | Cluster near duplicates by lexical or embedding similarity |
| `secret_scan` | Find and redact credentials |
| `token_counts` | Count tokens using a unigram vocabulary |
| `mixing` | Sample sources in target proportions into shuffled shards |
| `packing` | Pack tokenized documents into fixed-length sequences |
| `chat` | Render conversations with a loss mask, safe against marker injection |
| `sharding` | Write files that stay under a byte limit |

Documents are rows with a `doc_id` and a `text`. Every operator processes the full text, treats null
text as empty, returns empty output for empty input, and accepts extra columns with any name.
The rest of the library does not depend on this package.
"""
