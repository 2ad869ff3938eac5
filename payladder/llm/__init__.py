"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

The rest of payladder does not depend on this package. See README.md in this directory for an overview.
"""
