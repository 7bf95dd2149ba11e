"""Preparation of text corpora for language-model training: cleaning, filtering, de-duplication,
mixing, formatting and packing, each as a Spark job over whole tables."""
