"""Issue-difficulty classifier: labels, split, TF-IDF, oversampling, boosted trees, evaluation."""
