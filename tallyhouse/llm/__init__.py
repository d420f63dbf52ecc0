"""Preparation of language-model training data: Spark operators over documents, chats and vectors."""
