"""Operators that prepare text, vectors and dialogues for language-model training."""
