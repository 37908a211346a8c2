"""Operations for preparing language-model training data at scale:
near-duplicate search, decontamination, token counts, source mixing,
toxicity and quality scoring, language-model scoring, removal of repeated
passages, quality rules and sharding."""
