"""Column expressions for text, timestamps, keywords, languages, prompts and model call outcomes."""
