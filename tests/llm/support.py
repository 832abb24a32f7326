import random
import re

from stockyard.session import create_local_df


def make_corpus(spark, texts):
    return create_local_df(spark, [*enumerate(texts)], "doc_id long, text string")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_random_words(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvwé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def reference_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: min(component) for component in components for node in component}
