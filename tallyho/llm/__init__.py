"""Building blocks for preparing text corpora: cleaning, filtering, de-duplication, packing and scoring."""
