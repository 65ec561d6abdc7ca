"""Operators for preparing language-model training data: token stores, scans for secrets,
licences and toxicity, near-duplicate and repeated-passage removal, benchmark decontamination,
sequence packing, vector search and web-archive derivatives.

Each module holds one operator with its general interface; ``curata.llm.jobs`` applies them to
the corpus tables.
"""
