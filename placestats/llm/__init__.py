"""Text-corpus preparation: scoring, filtering, de-duplication, mixing,
archiving and tokenising documents, as Spark jobs.

Each module holds one operator.  ``queries`` binds the operators to the
tables of a folder with production settings.
"""
