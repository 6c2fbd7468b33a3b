"""DataFrame operators that stay distributed even when keys are heavily skewed."""
