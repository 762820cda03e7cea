"""Operations for preparing text, page and vector collections as model training data."""
