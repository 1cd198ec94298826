"""Ship passenger study: analyze survival and evaluate models that predict it."""
