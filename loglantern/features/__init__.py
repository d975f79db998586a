"""Feature extraction: convert log records to text, terms and TF-IDF features."""
