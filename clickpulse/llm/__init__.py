"""Text corpus preparation for language-model training: tokens, duplicates, quality, secrets, packing."""
