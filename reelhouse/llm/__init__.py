"""Operators that prepare text, web pages and chats as training data."""
