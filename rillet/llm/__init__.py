"""Operations of a training-data pipeline: language, duplicates, leaks,
personal data, page text, chat formatting and packing.

Nothing else in the library imports this subpackage.
"""
