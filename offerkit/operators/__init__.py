"""DataFrame-to-DataFrame operators: messages, registrations, training, features, offers, metrics."""
