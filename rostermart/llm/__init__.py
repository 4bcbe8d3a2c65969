"""Text preprocessing for language-model training: filtering, scanning, deduplication, mixing and tokenization.

The rest of the library does not import this package. See `README.md` in this directory for an overview.
"""
