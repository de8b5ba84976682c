"""Text preprocessing for language models: filtering, deduplication, archiving and tokenization.

The rest of the library does not depend on this package.
"""
