"""Which words complaint topics leave out."""
from shelfscope.plans import models
from shelfscope.plans.delivery import Delivery


def test_topics_leave_out_the_words_of_the_delivery(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stop = models.delivery_stop_words(spark, folder)
    assert {"also", "however", "without", "even"} <= stop
    assert {r.word for r in models.topic_stop_words(spark, folder).collect()} == stop
    terms = {r.term for r in models.topic_vocabulary(spark, folder).collect()}
    assert terms and not terms & stop
    model = models.fit_topics(Delivery(spark, folder).reviews, 500, stop)
    assert len(model.terms) > 10 and not set(model.terms) & stop
