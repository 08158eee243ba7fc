"""Jobs that prepare text for training language models.

Each module is one operator with its own interface; :mod:`trilex.llm.jobs`
applies them to the tables of a data folder.
"""
