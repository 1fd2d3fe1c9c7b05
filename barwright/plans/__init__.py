"""Multi-step jobs that build, maintain and report on the stored layers."""
