"""Operators for preparing language-model training data from documents, pages, vectors and chats."""
