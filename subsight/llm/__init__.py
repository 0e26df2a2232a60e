"""Operations on text corpora for training language models.

Each module holds one operator, which works on any table with an id and a text column, and a
query function of (spark, folder of tables) that applies it to the whole ``documents`` or
``embeddings`` table. Nothing else in the library imports this subpackage.
"""
