"""Training-data operators: near-duplicates, language, quality, language-model
scores, mixing, packing, page extraction and token counts over document tables."""
