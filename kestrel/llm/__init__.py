"""Preparing text for language-model training: cleaning, deduplication, filtering, tokens.

Each module holds one operator with a general interface (DataFrame in, DataFrame out);
``jobs`` applies them to a folder of tables. All of them share these rules:

* A null text is an empty text; texts are always read whole.
* Rows that share an id are kept apart where the result is per row, and count as one
  document where documents are counted or linked.
* Only the id and text columns are read, so other columns may have any name.
* An empty table gives an empty result with the same columns.
"""
