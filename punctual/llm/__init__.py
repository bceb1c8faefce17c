"""Training-corpus operators: counting, fingerprinting, deduplicating, filtering, masking and packing text.

Every operator takes and returns DataFrames; text is processed whole, in Arrow
batches inside tasks, and whatever grows with the corpus is shuffled, never
collected.  ``punctual.llm.queries`` applies each one to a folder of tables.
"""
