"""Given names by script and gender, by which people are found in texts.

Names used for both genders stand under the more frequent one. Names of months
(April, June) are left out.
"""

from __future__ import annotations

GIVEN_NAMES = {
    "female_latin": """
        Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alexis Alice Alicia Alina Alison Allison Amalia Amanda Amber Amelia Amélie Amina
        Amy Ana Andrea Angela Angelina Anita Anja Anke Anna Anne Annette Annie Antonia Ariana Ashley Astrid Audrey Aurora Ava Barbara Beate Beatrice
        Beatriz Bella Bernadette Beth Betty Beverly Birgit Bonnie Brenda Brigitte Brittany Camila Camille Carla Carmen Carol Carole Carolina Caroline
        Carolyn Catherine Cecilia Céline Chantal Charlotte Cheryl Chloe Chloé Christina Christine Cindy Claire Clara Claudia Claudine Colette Concepción
        Connie Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eileen Elaine Elena
        Eleanor Elisa Elisabeth Élise Elizabeth Elke Ella Ellen Elodie Elsa Emilia Emilie Emily Emma Erica Erika Esther Eva Eve Evelyn Fatima Fernanda
        Fiona Florence Frances Francesca Françoise Franziska Frieda Gabriela Gabriele Gabrielle Geneviève Gertrud Gina Giulia Gisela Gloria Grace Greta
        Hannah Heather Heidi Heike Helen Helena Hélène Helga Ida Ilse Ines Inés Inge Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle Jacqueline Jana
        Jane Janet Janice Jasmine Jean Jeanne Jennifer Jenny Jessica Jill Joan Joanna Johanna Josephine Joyce Juana Judith Judy Julia Juliana Julie
        Juliette Karen Karin Karina Katarzyna Kate Katharina Katherine Kathleen Kathryn Katja Katrin Kayla Kelly Kerstin Kimberly Kristin Lara Laura Lauren
        Lea Léa Lena Leonie Leslie Leticia Lily Linda Lisa Lois Lorena Louise Lucia Lucía Lucie Lucy Luisa Lydia Madeleine Madison Magdalena Małgorzata
        Manon Manuela Margaret Margarita Margot Marguerite Maria María Marianne Marie Marilyn Marina Marion Marlene Marta Martha Martina Martine Mary
        Mathilde Megan Melanie Melissa Mercedes Mia Michelle Mila Mónica Monica Monika Monique Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Noemi
        Nora Norma Olga Olivia Pamela Patricia Paula Pauline Petra Phyllis Pilar Rachel Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rose
        Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley Silke Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie
        Stephanie Susan Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Tina Tracy Ursula Ute Valentina Valeria
        Valerie Valérie Vanessa Vera Veronica Véronique Victoria Viktoria Virginia Virginie Vivian Wanda Wendy Yolanda Yvonne Zoe Zoé""",
    "male_latin": """
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfonso Alfred Ali Álvaro Anders Andre André Andreas Andrew Andrés
        Andrzej Angelo Anthony Antoine Anton Antonio Arnaud Arnold Arthur Arturo Axel Baptiste Benjamin Benoît Bernard Bernd Bernhard Bill Björn Bob Bobby
        Brandon Brian Bruce Bruno Bryan Carl Carlos Cédric César Charles Chris Christian Christoph Christophe Christopher Claude Clemens Clément Connor Craig
        Cristian Curtis Damien Dan Daniel David Dean Dennis Derek Didier Diego Dieter Dirk Dominik Dominique Donald Douglas Dylan Eduardo Edward Edwin Elias
        Elijah Emil Emilio Emmanuel Enrique Eric Erich Erik Ernesto Ernst Ethan Étienne Eugene Fabian Fabrice Federico Felipe Felix Fernando Florian Francesco
        Francis Francisco Franck François Frank Franz Fred Frederick Frédéric Friedrich Fritz Gabriel Gary Gaël Georg George Georges Gerald Gérard Gerhard
        Gilbert Gilles Giovanni Giuseppe Gonzalo Gordon Grégory Greg Gregory Guido Guillaume Guillermo Gustav Günter Günther Guy Hans Harald Harold Harry Hassan
        Hector Héctor Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Holger Horst Howard Hugo Ian Ibrahim Ignacio Isaac Ivan Iván Jack Jackson Jacob
        Jacques Jaime Jakob James Jan Jason Javier Jeff Jeffrey Jens Jérôme Jeremy Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Joe Joel Johan Johann Johannes
        John Johnny Jonas Jonathan Jordan Jorge Jörg José Jose Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Karl Kai Keith Ken Kenneth Kevin
        Klaus Konrad Kurt Kyle Larry Lars Laurent Lawrence Leo Leon Léon Leonard Leonardo Liam Logan Lorenzo Louis Luc Luca Lucas Ludwig Luis Lukas Luke Manfred
        Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Marvin Mason Mateo Mathieu Matthew Matthias Maurice Max Maxime Maximilian Michael Michał
        Michel Miguel Mike Mohamed Mohammed Moritz Muhammad Nathan Neil Nicholas Nick Nicolas Nicolás Niklas Nils Noah Norbert Norman Olaf Oliver Olivier Omar
        Oscar Óscar Otto Pablo Pascal Patrick Paul Paulo Pedro Peter Philip Philipp Philippe Phillip Pierre Piotr Quentin Rafael Rainer Ralf Ralph Ramón Randy Raúl
        Raymond Rémi René Ricardo Richard Robert Roberto Robin Rodrigo Roger Roland Rolf Roman Romain Ronald Roy Rubén Rudolf Russell Ryan Salvador Sam Samuel Scott
        Sean Sebastian Sebastián Sébastien Serge Sergio Simon Stefan Stéphane Stephen Steve Steven Stuart Sven Sylvain Ted Terry Theo Théo Theodor Theodore Thierry
        Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tony Travis Tyler Udo Ulrich Uwe Vicente Victor Víctor Vincent Walter Wayne Werner Wilhelm Will William
        Willy Wolfgang Xavier Yann Yves Yusuf Zachary""",
    "female_cyrillic": """
        Александра Алина Алиса Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета
        Жанна Зинаида Зоя Инна Ирина Карина Кира Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга
        Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    "male_cyrillic": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
        Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Петр
        Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Эдуард Юрий Яков Ярослав""",
}
GIVEN_NAMES = {kind: tuple(names.split()) for kind, names in GIVEN_NAMES.items()}


def any_of(names: list[str]) -> str:
    """A pattern for all the names that branches letter by letter, so its cost
    hardly grows with their number."""
    rest: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        if name:
            rest.setdefault(name[0], []).append(name[1:])
    branches = "|".join(first + (any_of(tails) if tails != [""] else "") for first, tails in rest.items())
    return f"(?:{branches})" + ("?" if "" in names else "")
