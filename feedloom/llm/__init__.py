"""Text operators for preparing training corpora, and the jobs that apply them."""
